-- Failures per data check on staged yellow and for-hire trips.
WITH stage_yellow_trips AS (@stage_yellow_trips@), stage_fhv_trips AS (@stage_fhv_trips@), checks AS (
  SELECT 'tripid_unique' AS check_name, 'stage_yellow_trips' AS model, count(*) FILTER (tripid IN (SELECT tripid FROM stage_yellow_trips GROUP BY 1 HAVING count(*) > 1)) AS failures FROM stage_yellow_trips
  UNION ALL
  SELECT 'tripid_not_null' AS check_name, 'stage_yellow_trips' AS model, count(*) FILTER (tripid IS NULL) AS failures FROM stage_yellow_trips
  UNION ALL
  SELECT 'pickup_locationid_in_zones' AS check_name, 'stage_yellow_trips' AS model, count(*) FILTER (pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS failures FROM stage_yellow_trips
  UNION ALL
  SELECT 'dropoff_locationid_in_zones' AS check_name, 'stage_yellow_trips' AS model, count(*) FILTER (dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS failures FROM stage_yellow_trips
  UNION ALL
  SELECT 'payment_type_accepted' AS check_name, 'stage_yellow_trips' AS model, count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS failures FROM stage_yellow_trips
  UNION ALL
  SELECT 'tripid_unique' AS check_name, 'stage_fhv_trips' AS model, count(*) FILTER (tripid IN (SELECT tripid FROM stage_fhv_trips GROUP BY 1 HAVING count(*) > 1)) AS failures FROM stage_fhv_trips
  UNION ALL
  SELECT 'tripid_not_null' AS check_name, 'stage_fhv_trips' AS model, count(*) FILTER (tripid IS NULL) AS failures FROM stage_fhv_trips
  UNION ALL
  SELECT 'pickup_locationid_in_zones' AS check_name, 'stage_fhv_trips' AS model, count(*) FILTER (pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS failures FROM stage_fhv_trips
  UNION ALL
  SELECT 'dropoff_locationid_in_zones' AS check_name, 'stage_fhv_trips' AS model, count(*) FILTER (dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS failures FROM stage_fhv_trips
)
SELECT check_name, model, 'warn' AS severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE 'warn' END AS status FROM checks
