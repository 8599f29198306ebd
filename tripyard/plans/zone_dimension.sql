-- Zone dimension: the service zone Boro becomes Green.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone, replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zones
