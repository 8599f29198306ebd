-- Landed for-hire rows: parsed times, missing location ids as 0, month of the source file.
SELECT dispatching_base_num, try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
       try_strptime(dropOff_datetime, '%Y-%m-%d %H:%M:%S') AS dropoff_datetime,
       coalesce(CAST(PUlocationID AS BIGINT), 0) AS PUlocationID, coalesce(CAST(DOlocationID AS BIGINT), 0) AS DOlocationID,
       SR_Flag, Affiliated_base_number, regexp_extract(source_file, '(\d{4}-\d{2})', 1) AS source_month
FROM fhv_trips
