-- Green and yellow hourly revenue side by side per location known to the zone lookup.
WITH h AS (@hourly_zone_revenue@),
g AS (SELECT hour, zone, amount AS green_amount, number_records AS green_number_records FROM h WHERE service = 'green'),
y AS (SELECT hour, zone, amount AS yellow_amount, number_records AS yellow_number_records FROM h WHERE service = 'yellow'),
b AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone, green_amount, green_number_records,
             yellow_amount, yellow_number_records FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
SELECT b.hour, CAST(z.locationid AS BIGINT) AS locationid, green_amount, green_number_records, yellow_amount,
       yellow_number_records, z.borough, z.zone AS zone_name, z.service_zone
FROM b JOIN taxi_zones z ON b.zone = z.locationid
