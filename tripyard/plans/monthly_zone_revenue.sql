-- Monthly revenue per pickup zone name, month and service.
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare, CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
       CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax, CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
       CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount, CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
       CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
       CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
       count(tripid) AS total_monthly_trips,
       CAST(avg(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
       CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
FROM (@trip_facts@)
GROUP BY 1, 2, 3
