-- Staged for-hire trips: rows with a base, parsed times, hashed trip id; repeats kept.
SELECT md5(dispatching_base_num || '-' || coalesce(strftime(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S.%f'), '_null_')) AS tripid,
       dispatching_base_num,
       CAST(PUlocationID AS BIGINT) AS pickup_locationid, CAST(DOlocationID AS BIGINT) AS dropoff_locationid,
       try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       CAST(SR_Flag AS BIGINT) AS sr_flag, Affiliated_base_number AS affiliated_base_number
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
