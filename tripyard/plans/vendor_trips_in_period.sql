-- Vendor 1's yellow trips with a pickup dated 2019-06-01 .. 2020-12-31.
SELECT count(*) AS trips FROM yellow_trips
WHERE VendorID = 1 AND CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2020-12-31'
