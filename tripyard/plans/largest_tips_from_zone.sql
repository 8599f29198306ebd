-- Dropoff zones of the five largest green tips from Bramble Commons North in 2019-10-01 .. 2019-11-01.
WITH t AS (
  SELECT dz.zone AS dropoff_zone, g.tip_amount
  FROM green_trips g
  JOIN taxi_zones pz ON g.PULocationID = pz.locationid
  LEFT JOIN taxi_zones dz ON g.DOLocationID = dz.locationid
  WHERE pz.zone = 'Bramble Commons North'
    AND CAST(g.lpep_pickup_datetime AS DATE) BETWEEN DATE '2019-10-01' AND DATE '2019-11-01'
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY tip_amount DESC NULLS LAST, dropoff_zone ASC NULLS LAST) AS position, dropoff_zone, tip_amount FROM t
) WHERE position <= 5
