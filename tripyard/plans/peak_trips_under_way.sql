-- Trips under way at each pickup and at midnight, counted one by one.
WITH facts AS (@trip_facts@),
trips AS (SELECT service_type, pickup_datetime AS s, dropoff_datetime AS e FROM facts WHERE dropoff_datetime > pickup_datetime),
days AS (SELECT service_type, CAST(s AS DATE) AS trip_date, count(*) AS trips_started FROM trips GROUP BY ALL),
moments AS (
  SELECT DISTINCT service_type, CAST(s AS DATE) AS trip_date, s AS moment FROM trips
  UNION SELECT service_type, trip_date, CAST(trip_date AS TIMESTAMP) FROM days),
counted AS (
  SELECT m.service_type, m.trip_date, m.moment, count(t.s) AS trips
  FROM moments m LEFT JOIN trips t ON t.service_type = m.service_type AND t.s <= m.moment AND t.e > m.moment
  GROUP BY ALL),
averages AS (
  SELECT d.service_type, d.trip_date,
         sum(epoch_us(least(t.e, CAST(d.trip_date AS TIMESTAMP) + INTERVAL 1 DAY)) - epoch_us(greatest(t.s, CAST(d.trip_date AS TIMESTAMP)))) / 86400e6 AS avg_trips
  FROM days d JOIN trips t ON t.service_type = d.service_type AND t.s < CAST(d.trip_date AS TIMESTAMP) + INTERVAL 1 DAY AND t.e > CAST(d.trip_date AS TIMESTAMP)
  GROUP BY ALL)
SELECT service_type, trip_date, trips_started, max(trips) AS peak_trips, min_by(moment, {'order': -trips, 'moment': moment}) AS peak_time, any_value(avg_trips) AS avg_trips
FROM counted JOIN days USING (service_type, trip_date) JOIN averages USING (service_type, trip_date)
GROUP BY ALL
