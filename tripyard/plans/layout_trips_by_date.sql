-- Yellow trips with their dropoff date as partition value.
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, fare_amount, total_amount,
       CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date
FROM yellow_trips
