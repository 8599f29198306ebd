-- Exact continuous p97, p95, p90 of valid fares per service, year and month.
SELECT service_type, pickup_year, pickup_month,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.97) AS p97,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.95) AS p95,
       quantile_cont(CAST(fare_amount AS DOUBLE), 0.90) AS p90
FROM (@trip_facts@)
WHERE fare_amount > 0 AND trip_distance > 0 AND payment_type_description IN ('Cash', 'Credit card')
GROUP BY 1, 2, 3
