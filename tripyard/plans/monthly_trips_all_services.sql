-- Trips and zero-distance trips per service and pickup month.
WITH r AS (
  SELECT 'yellow' AS service, tpep_pickup_datetime AS t, trip_distance AS d FROM yellow_trips
  UNION ALL SELECT 'green', lpep_pickup_datetime, trip_distance FROM green_trips
  UNION ALL SELECT 'fhv', try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), NULL FROM fhv_trips
  UNION ALL SELECT 'fhvhv', pickup_datetime, NULL FROM hvfhv_trips
)
SELECT service, CAST(date_trunc('month', t) AS DATE) AS pickup_month, count(*) AS trips,
       CASE WHEN service IN ('yellow', 'green') THEN count(*) FILTER (WHERE d = 0) END AS zero_distance_trips
FROM r WHERE t IS NOT NULL GROUP BY 1, 2
