SELECT type, subnet, sensor FROM sensor_registry
EXCEPT
SELECT type, subnet, sensor FROM sensor_removed
