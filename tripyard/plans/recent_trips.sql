-- Trip facts picked up on or after 30 days before 2021-12-31.
SELECT tripid, service_type, pickup_datetime, pickup_zone, total_amount
FROM (@trip_facts@) WHERE pickup_datetime >= CAST(DATE '2021-12-31' - INTERVAL 30 DAY AS TIMESTAMP)
