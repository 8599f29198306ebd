-- Raw green and yellow trips per monthly file by what became of them.
WITH known AS (SELECT locationid FROM taxi_zones WHERE borough <> 'Unknown'), ranked AS (
  SELECT 'Green' AS service_type, source_file, VendorID, PULocationID, DOLocationID, row_number() OVER (
    PARTITION BY VendorID, lpep_pickup_datetime
    ORDER BY lpep_dropoff_datetime NULLS LAST, store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST,
             PULocationID NULLS LAST, DOLocationID NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
             fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST,
             tolls_amount NULLS LAST, ehail_fee NULLS LAST, improvement_surcharge NULLS LAST,
             total_amount NULLS LAST, payment_type NULLS LAST, trip_type NULLS LAST, congestion_surcharge NULLS LAST,
             source_file NULLS LAST) AS rn
  FROM green_trips
  UNION ALL
  SELECT 'Yellow' AS service_type, source_file, VendorID, PULocationID, DOLocationID, row_number() OVER (
    PARTITION BY VendorID, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
             RatecodeID NULLS LAST, store_and_fwd_flag NULLS LAST, PULocationID NULLS LAST, DOLocationID NULLS LAST,
             payment_type NULLS LAST, fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST,
             tip_amount NULLS LAST, tolls_amount NULLS LAST, improvement_surcharge NULLS LAST,
             total_amount NULLS LAST, congestion_surcharge NULLS LAST, airport_fee NULLS LAST,
             source_file NULLS LAST) AS rn
  FROM yellow_trips
), outcomes AS (
  SELECT service_type, source_file, CASE
    WHEN VendorID IS NULL THEN 'no_vendor'
    WHEN rn > 1 THEN 'superseded'
    WHEN PULocationID IN (SELECT locationid FROM known) AND DOLocationID IN (SELECT locationid FROM known) THEN 'loaded'
    ELSE 'unknown_zone' END AS outcome
  FROM ranked
)
SELECT service_type, source_file, count(*) AS raw_rows,
       count(*) FILTER (outcome = 'no_vendor') AS no_vendor, count(*) FILTER (outcome = 'superseded') AS superseded,
       count(*) FILTER (outcome = 'unknown_zone') AS unknown_zone, count(*) FILTER (outcome = 'loaded') AS loaded
FROM outcomes GROUP BY ALL
