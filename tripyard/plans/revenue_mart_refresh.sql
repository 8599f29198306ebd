-- Rows of the monthly revenue mart that the files of 2021-06 add, remove or change.
WITH after AS (@monthly_zone_revenue@), before AS (
  WITH green_trips AS (SELECT * FROM main.green_trips WHERE source_file NOT LIKE '%2021-06%'),
       yellow_trips AS (SELECT * FROM main.yellow_trips WHERE source_file NOT LIKE '%2021-06%')
  SELECT * FROM (@monthly_zone_revenue@)
)
SELECT revenue_zone, revenue_month, service_type,
       CASE WHEN b.total_monthly_trips IS NULL THEN 'added' WHEN a.total_monthly_trips IS NULL THEN 'removed' ELSE 'updated' END AS change,
       b.total_monthly_trips AS trips_before, a.total_monthly_trips AS trips_after,
       b.revenue_monthly_total_amount AS total_before, a.revenue_monthly_total_amount AS total_after
FROM before b FULL JOIN after a USING (revenue_zone, revenue_month, service_type)
WHERE b.total_monthly_trips IS DISTINCT FROM a.total_monthly_trips
   OR b.revenue_monthly_total_amount IS DISTINCT FROM a.revenue_monthly_total_amount
