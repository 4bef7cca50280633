SELECT request_id,
       strftime(requested_at, '%Y-%m-%d %H:%M:%S') AS range_bound, strftime(requested_at, '%Y%m%d%H%M%S') AS file_stamp,
       strftime(requested_at, '%Y%m%d') AS date_key, strftime(requested_at, '%Y_%m_%d') AS date_stamp
FROM consumption_requests
