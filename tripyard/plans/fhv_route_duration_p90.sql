-- Exact p90 for-hire trip duration (whole seconds) per year, month and location pair.
SELECT pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
       quantile_cont(CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS DOUBLE), 0.9) AS trip_duration_p90
FROM (@fhv_trip_facts@)
WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
GROUP BY 1, 2, 3, 4
