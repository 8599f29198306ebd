-- Green pickup zones whose total amount on 2019-10-18 exceeds 200, by trip count.
WITH g AS (
  SELECT z.zone, count(*) AS trips, sum(t.total_amount) AS total_amount_sum
  FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
  WHERE CAST(t.lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
  GROUP BY z.zone HAVING sum(t.total_amount) > 200
)
SELECT row_number() OVER (ORDER BY trips DESC, zone ASC NULLS LAST) AS position, zone, trips, total_amount_sum FROM g
