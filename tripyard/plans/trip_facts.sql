-- Green and yellow trip facts: both zones known (borough not Unknown), zone names, calendar columns.
WITH trips AS (
  SELECT *, 'Green' AS service_type FROM (@stage_green_trips@)
  UNION ALL
  SELECT *, 'Yellow' AS service_type FROM (@stage_yellow_trips@)
), z AS (SELECT locationid, borough, zone FROM taxi_zones WHERE borough <> 'Unknown')
SELECT t.tripid, t.vendorid, t.service_type, t.ratecodeid, t.pickup_locationid, pz.borough AS pickup_borough,
       pz.zone AS pickup_zone, t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
       t.pickup_datetime, CAST(year(t.pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(quarter(t.pickup_datetime) AS INTEGER) AS pickup_quarter,
       CAST(year(t.pickup_datetime) AS VARCHAR) || '/Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR) AS pickup_year_qtr,
       CAST(month(t.pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(year(t.pickup_datetime) - 1 AS VARCHAR) || '/Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR) AS previous_pickup_year_qtr,
       t.dropoff_datetime, t.store_and_fwd_flag, t.passenger_count, t.trip_distance, t.trip_type, t.fare_amount,
       t.extra, t.mta_tax, t.tip_amount, t.tolls_amount, t.ehail_fee, t.improvement_surcharge, t.total_amount,
       t.payment_type, t.payment_type_description
FROM trips t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid
