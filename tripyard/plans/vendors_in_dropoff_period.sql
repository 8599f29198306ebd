-- Distinct yellow vendors with a dropoff dated 2021-03-01 .. 2021-03-15.
SELECT DISTINCT VendorID FROM yellow_trips
WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-15'
