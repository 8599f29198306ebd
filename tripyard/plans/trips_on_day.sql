-- Yellow trips starting on 2021-10-15.
SELECT count(*) AS trips FROM yellow_trips WHERE CAST(tpep_pickup_datetime AS DATE) = DATE '2021-10-15'
