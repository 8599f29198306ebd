-- Delimited ride messages typed by position, one row per record.
WITH r AS (SELECT DISTINCT "partition", "offset", decode(value) AS v FROM ride_messages WHERE topic = 'rides_csv'),
s AS (SELECT "partition", "offset", string_split(v, ', ') AS f FROM r)
SELECT "partition", "offset",
       TRY_CAST(round(TRY_CAST(trim(f[1]) AS DECIMAL(38,6))) AS INTEGER) AS vendor_id,
       try_strptime(f[2], '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       try_strptime(f[3], '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       TRY_CAST(round(TRY_CAST(trim(f[4]) AS DECIMAL(38,6))) AS INTEGER) AS passenger_count,
       TRY_CAST(trim(f[5]) AS FLOAT) AS trip_distance,
       TRY_CAST(round(TRY_CAST(trim(f[6]) AS DECIMAL(38,6))) AS INTEGER) AS payment_type,
       TRY_CAST(trim(f[7]) AS FLOAT) AS total_amount
FROM s
