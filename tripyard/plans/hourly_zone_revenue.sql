-- Revenue and trips per pickup hour and location since 2020-01-01, per service.
SELECT 'green' AS service, date_trunc('hour', lpep_pickup_datetime) AS hour, PULocationID AS zone,
       sum(total_amount) AS amount, count(*) AS number_records
FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
UNION ALL
SELECT 'yellow', date_trunc('hour', tpep_pickup_datetime), PULocationID, sum(total_amount), count(*)
FROM yellow_trips WHERE tpep_pickup_datetime >= TIMESTAMP '2020-01-01 00:00:00' GROUP BY 1, 2, 3
