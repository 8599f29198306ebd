-- Monthly revenue per pickup location id and service from every raw green and yellow row.
WITH r AS (
  SELECT 'green' AS service_type, lpep_pickup_datetime AS pickup_datetime, PULocationID, fare_amount, extra, mta_tax,
         tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM green_trips
  UNION ALL
  SELECT 'yellow', tpep_pickup_datetime, PULocationID, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, total_amount, congestion_surcharge, passenger_count, trip_distance
  FROM yellow_trips
)
SELECT PULocationID AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra, sum(mta_tax) AS revenue_monthly_mta_tax,
       sum(tip_amount) AS revenue_monthly_tip_amount, sum(tolls_amount) AS revenue_monthly_tolls_amount,
       sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge, sum(total_amount) AS revenue_monthly_total_amount,
       sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
       avg(passenger_count) AS avg_monthly_passenger_count, avg(trip_distance) AS avg_monthly_trip_distance
FROM r GROUP BY 1, 2, 3
