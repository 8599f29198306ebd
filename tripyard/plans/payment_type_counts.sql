-- Trips per payment type on raw and on staged green trips.
SELECT 'raw' AS source, CAST(payment_type AS BIGINT) AS payment_type, count(*) AS trips FROM green_trips GROUP BY 1, 2
UNION ALL
SELECT 'staged' AS source, payment_type, count(*) AS trips FROM (@stage_green_trips@) GROUP BY 1, 2
