-- Staged green trips: one survivor per (vendor, pickup), earliest dropoff, then every other column, nulls last.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY VendorID, lpep_pickup_datetime
    ORDER BY lpep_dropoff_datetime NULLS LAST, store_and_fwd_flag NULLS LAST, RatecodeID NULLS LAST,
             PULocationID NULLS LAST, DOLocationID NULLS LAST, passenger_count NULLS LAST, trip_distance NULLS LAST,
             fare_amount NULLS LAST, extra NULLS LAST, mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
             ehail_fee NULLS LAST, improvement_surcharge NULLS LAST, total_amount NULLS LAST, payment_type NULLS LAST,
             trip_type NULLS LAST, congestion_surcharge NULLS LAST, source_file NULLS LAST) AS rn
  FROM green_trips WHERE VendorID IS NOT NULL
)
SELECT md5(CAST(VendorID AS VARCHAR) || '-' || strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f')) AS tripid,
       CAST(VendorID AS BIGINT) AS vendorid, CAST(RatecodeID AS BIGINT) AS ratecodeid,
       CAST(PULocationID AS BIGINT) AS pickup_locationid, CAST(DOLocationID AS BIGINT) AS dropoff_locationid,
       CAST(lpep_pickup_datetime AS TIMESTAMP) AS pickup_datetime, CAST(lpep_dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(18,2)) AS trip_distance, CAST(trip_type AS BIGINT) AS trip_type,
       CAST(fare_amount AS DECIMAL(18,2)) AS fare_amount, CAST(extra AS DECIMAL(18,2)) AS extra,
       CAST(mta_tax AS DECIMAL(18,2)) AS mta_tax, CAST(tip_amount AS DECIMAL(18,2)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(18,2)) AS tolls_amount, CAST(0 AS DECIMAL(18,2)) AS ehail_fee,
       CAST(improvement_surcharge AS DECIMAL(18,2)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(18,2)) AS total_amount,
       CAST(coalesce(payment_type, 0) AS BIGINT) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END AS payment_type_description
FROM ranked WHERE rn = 1
