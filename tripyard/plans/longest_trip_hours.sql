-- Longest yellow trip in calendar-day hours and elapsed hours.
SELECT max(date_diff('day', CAST(tpep_pickup_datetime AS DATE), CAST(tpep_dropoff_datetime AS DATE)) * 24) AS day_hours,
       max(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600.0) AS elapsed_hours
FROM yellow_trips
