-- Failures per data check on staged green trips and the revenue mart.
WITH s AS (@stage_green_trips@),
counts AS (
  SELECT
    (SELECT coalesce(sum(n), 0) FROM (SELECT tripid, count(*) AS n FROM s WHERE tripid IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS tripid_unique,
    (SELECT count(*) FROM s WHERE tripid IS NULL) AS tripid_not_null,
    (SELECT count(*) FROM s WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS pu,
    (SELECT count(*) FROM s WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS dz,
    (SELECT count(*) FROM s WHERE payment_type IS NULL OR payment_type NOT IN (1, 2, 3, 4, 5, 6)) AS pay,
    (SELECT count(*) FROM (@monthly_zone_revenue@) WHERE revenue_monthly_total_amount IS NULL) AS mart_nulls
)
SELECT 'tripid_unique' AS check_name, 'stage_green_trips' AS model, 'warn' AS severity, CAST(tripid_unique AS BIGINT) AS failures,
       CASE WHEN tripid_unique = 0 THEN 'pass' ELSE 'warn' END AS status FROM counts
UNION ALL SELECT 'tripid_not_null', 'stage_green_trips', 'warn', tripid_not_null, CASE WHEN tripid_not_null = 0 THEN 'pass' ELSE 'warn' END FROM counts
UNION ALL SELECT 'pickup_locationid_in_zones', 'stage_green_trips', 'warn', pu, CASE WHEN pu = 0 THEN 'pass' ELSE 'warn' END FROM counts
UNION ALL SELECT 'dropoff_locationid_in_zones', 'stage_green_trips', 'warn', dz, CASE WHEN dz = 0 THEN 'pass' ELSE 'warn' END FROM counts
UNION ALL SELECT 'payment_type_accepted', 'stage_green_trips', 'warn', pay, CASE WHEN pay = 0 THEN 'pass' ELSE 'warn' END FROM counts
UNION ALL SELECT 'revenue_monthly_total_amount_not_null', 'monthly_zone_revenue', 'error', mart_nulls, CASE WHEN mart_nulls = 0 THEN 'pass' ELSE 'fail' END FROM counts
