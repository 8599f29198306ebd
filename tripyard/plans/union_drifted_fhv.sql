-- For-hire and high-volume trips in one schema with DOUBLE location ids.
SELECT 'fhv' AS service, CAST(NULL AS VARCHAR) AS hvfhs_license_num, dispatching_base_num,
       try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       PUlocationID AS pulocationid, DOlocationID AS dolocationid
FROM fhv_trips
UNION ALL
SELECT 'fhvhv', hvfhs_license_num, dispatching_base_num, pickup_datetime, dropoff_datetime,
       CAST(PULocationID AS DOUBLE), CAST(DOLocationID AS DOUBLE)
FROM hvfhv_trips
