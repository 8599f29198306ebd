-- Quarterly revenue with the same quarter a year earlier and growth in percent.
WITH q AS (
  SELECT service_type, pickup_year_qtr, previous_pickup_year_qtr, CAST(sum(total_amount) AS DECIMAL(28,2)) AS current_revenue
  FROM (@trip_facts@) GROUP BY 1, 2, 3
)
SELECT c.service_type, c.pickup_year_qtr, c.current_revenue, c.previous_pickup_year_qtr, p.current_revenue AS previous_revenue,
       CASE WHEN p.current_revenue <> 0
            THEN CAST(c.current_revenue - p.current_revenue AS DOUBLE) / CAST(p.current_revenue AS DOUBLE) * 100 END AS revenue_growth
FROM q c LEFT JOIN q p ON c.service_type = p.service_type AND c.previous_pickup_year_qtr = p.pickup_year_qtr
