-- For-hire trip facts: both zones known, zone names, calendar columns.
WITH z AS (SELECT locationid, borough, zone FROM taxi_zones WHERE borough <> 'Unknown')
SELECT t.tripid, t.dispatching_base_num, t.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       t.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone, t.pickup_datetime, t.dropoff_datetime,
       CAST(year(t.pickup_datetime) AS INTEGER) AS pickup_year, CAST(quarter(t.pickup_datetime) AS INTEGER) AS pickup_quarter,
       CAST(year(t.pickup_datetime) AS VARCHAR) || '/Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR) AS pickup_year_qtr,
       CAST(month(t.pickup_datetime) AS INTEGER) AS pickup_month,
       CAST(year(t.pickup_datetime) - 1 AS VARCHAR) || '/Q' || CAST(quarter(t.pickup_datetime) AS VARCHAR) AS previous_pickup_year_qtr,
       t.sr_flag, t.affiliated_base_number
FROM (@stage_fhv_trips@) t
JOIN z pz ON t.pickup_locationid = pz.locationid
JOIN z dz ON t.dropoff_locationid = dz.locationid
