-- Rows per dropoff date, largest first.
WITH c AS (SELECT CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date, count(*) AS trips FROM yellow_trips GROUP BY 1)
SELECT row_number() OVER (ORDER BY trips DESC, dropoff_date) AS position, dropoff_date, trips FROM c
