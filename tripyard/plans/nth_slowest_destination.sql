-- Per pickup zone in 2019-11, the destinations whose p90 duration ranks second slowest.
WITH z AS (SELECT locationid, zone FROM taxi_zones WHERE borough <> 'Unknown'),
p AS (SELECT * FROM (@fhv_route_duration_p90@) WHERE pickup_year = 2019 AND pickup_month = 11),
n AS (
  SELECT pz.zone AS pickup_zone, dz.zone AS dropoff_zone, p.pickup_locationid, p.dropoff_locationid, p.trip_duration_p90,
         rank() OVER (PARTITION BY pz.zone ORDER BY p.trip_duration_p90 DESC) AS rk
  FROM p JOIN z pz ON p.pickup_locationid = pz.locationid JOIN z dz ON p.dropoff_locationid = dz.locationid
)
SELECT pickup_zone, dropoff_zone, pickup_locationid, dropoff_locationid, trip_duration_p90 FROM n WHERE rk = 2
