-- Pickup dates of the green trips with the largest distance.
SELECT DISTINCT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, trip_distance
FROM green_trips WHERE trip_distance = (SELECT max(trip_distance) FROM green_trips)
