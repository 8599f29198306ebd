-- Green trips per distance band, pickup and dropoff both within 2019-10-01 .. 2019-11-01 (inclusive).
WITH p AS (
  SELECT trip_distance AS d FROM green_trips
  WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2019-10-01 00:00:00' AND TIMESTAMP '2019-11-01 00:00:00'
    AND lpep_dropoff_datetime BETWEEN TIMESTAMP '2019-10-01 00:00:00' AND TIMESTAMP '2019-11-01 00:00:00'
)
SELECT 'up_to_1' AS band, count(*) FILTER (WHERE d <= 1) AS trips FROM p
UNION ALL SELECT '1_to_3', count(*) FILTER (WHERE d > 1 AND d <= 3) FROM p
UNION ALL SELECT '3_to_7', count(*) FILTER (WHERE d > 3 AND d <= 7) FROM p
UNION ALL SELECT '7_to_10', count(*) FILTER (WHERE d > 7 AND d <= 10) FROM p
UNION ALL SELECT 'over_10', count(*) FILTER (WHERE d > 10) FROM p
