-- Months ranked by total valid fare within service and year.
WITH t AS (
  SELECT service_type, pickup_year, pickup_month, CAST(sum(fare_amount) AS DECIMAL(28,2)) AS total_fare
  FROM (@trip_facts@)
  WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
  GROUP BY 1, 2, 3
)
SELECT service_type, pickup_year, pickup_month, total_fare,
       CAST(rank() OVER (PARTITION BY service_type, pickup_year ORDER BY total_fare DESC) AS INTEGER) AS fare_rank,
       percent_rank() OVER (PARTITION BY service_type, pickup_year ORDER BY total_fare DESC) AS fare_percentile_rank
FROM t
