-- The 100 latest yellow dropoffs dated 2021-03-01 .. 2021-03-15.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY tpep_dropoff_datetime DESC) AS position, CAST(tpep_dropoff_datetime AS TIMESTAMP) AS tpep_dropoff_datetime
  FROM yellow_trips WHERE CAST(tpep_dropoff_datetime AS DATE) BETWEEN DATE '2021-03-01' AND DATE '2021-03-15'
) WHERE position <= 100
