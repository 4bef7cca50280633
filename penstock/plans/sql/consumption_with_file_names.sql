SELECT *, strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.zip') AS archive, strftime(ref_date, 'CONSUMPTION_%Y_%m_%d.csv') AS member
FROM consumption
