-- Distinct yellow vendors with a pickup dated 2019-06-01 .. 2019-06-30.
SELECT DISTINCT VendorID FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2019-06-01' AND DATE '2019-06-30'
