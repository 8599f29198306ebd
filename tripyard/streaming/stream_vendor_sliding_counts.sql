-- Rides per vendor in 10-minute windows sliding every 5 minutes on pickup time.
WITH r AS (SELECT * FROM (@decode_delimited_rides@) WHERE tpep_pickup_datetime IS NOT NULL),
w AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, tpep_pickup_datetime) AS s0, vendor_id FROM r
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, vendor_id, count(*) AS count
FROM (SELECT s0 AS window_start, vendor_id FROM w UNION ALL SELECT s0 - INTERVAL 5 MINUTE, vendor_id FROM w)
GROUP BY 1, 2, 3
