-- Valid trips with a fare above the continuous 95th percentile of their service and month.
WITH fares AS (
  SELECT * FROM (@trip_facts@)
  WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
), limits AS (
  SELECT service_type, pickup_year, pickup_month,
         CAST(round(quantile_cont(CAST(fare_amount AS DOUBLE), 0.95), 4) AS DECIMAL(18,4)) AS p95
  FROM fares GROUP BY ALL
)
SELECT service_type, tripid, pickup_datetime, pickup_zone, dropoff_zone, trip_distance, fare_amount, p95
FROM fares JOIN limits USING (service_type, pickup_year, pickup_month)
WHERE fare_amount > p95
