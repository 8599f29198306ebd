-- JSON ride messages typed by field name, one row per record; timestamps as strings or one-element arrays.
WITH r AS (SELECT DISTINCT "partition", "offset", decode("key") AS k, decode(value) AS v
           FROM ride_messages WHERE topic = 'rides_json'),
j AS (SELECT *, CASE WHEN json_valid(v) THEN v END AS doc FROM r),
t AS (
  SELECT "partition", "offset", k,
         json_extract_string(doc, '$.vendor_id') AS vendor_id,
         CASE WHEN json_type(doc, '$.tpep_pickup_datetime') = 'ARRAY' THEN json_extract_string(doc, '$.tpep_pickup_datetime[0]')
              ELSE json_extract_string(doc, '$.tpep_pickup_datetime') END AS pu,
         CASE WHEN json_type(doc, '$.tpep_dropoff_datetime') = 'ARRAY' THEN json_extract_string(doc, '$.tpep_dropoff_datetime[0]')
              ELSE json_extract_string(doc, '$.tpep_dropoff_datetime') END AS dz,
         json_extract_string(doc, '$.passenger_count') AS pc, json_extract_string(doc, '$.trip_distance') AS td,
         json_extract_string(doc, '$.pu_location_id') AS pul, json_extract_string(doc, '$.do_location_id') AS dol,
         json_extract_string(doc, '$.payment_type') AS pt, json_extract_string(doc, '$.fare_amount') AS fa,
         json_extract_string(doc, '$.tip_amount') AS ta, json_extract_string(doc, '$.total_amount') AS tot
  FROM j
)
SELECT "partition", "offset",
       TRY_CAST(round(TRY_CAST(trim(k) AS DECIMAL(38,6))) AS INTEGER) AS key_location,
       TRY_CAST(round(TRY_CAST(trim(vendor_id) AS DECIMAL(38,6))) AS INTEGER) AS vendor_id,
       try_strptime(pu, '%Y-%m-%d %H:%M:%S') AS tpep_pickup_datetime,
       try_strptime(dz, '%Y-%m-%d %H:%M:%S') AS tpep_dropoff_datetime,
       TRY_CAST(round(TRY_CAST(trim(pc) AS DECIMAL(38,6))) AS INTEGER) AS passenger_count,
       TRY_CAST(trim(td) AS DECIMAL(18,2)) AS trip_distance,
       TRY_CAST(round(TRY_CAST(trim(pul) AS DECIMAL(38,6))) AS INTEGER) AS pu_location_id,
       TRY_CAST(round(TRY_CAST(trim(dol) AS DECIMAL(38,6))) AS INTEGER) AS do_location_id,
       TRY_CAST(round(TRY_CAST(trim(pt) AS DECIMAL(38,6))) AS INTEGER) AS payment_type,
       TRY_CAST(trim(fa) AS DECIMAL(18,2)) AS fare_amount,
       TRY_CAST(trim(ta) AS DECIMAL(18,2)) AS tip_amount,
       TRY_CAST(trim(tot) AS DECIMAL(18,2)) AS total_amount
FROM t
