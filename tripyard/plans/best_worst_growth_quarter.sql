-- Best and worst year-over-year growth quarter of 2020 per service; ties to the earlier label.
WITH g AS (SELECT * FROM (@quarterly_revenue_growth@) WHERE revenue_growth IS NOT NULL AND pickup_year_qtr LIKE '2020/%'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY service_type ORDER BY revenue_growth DESC, pickup_year_qtr) AS b,
            row_number() OVER (PARTITION BY service_type ORDER BY revenue_growth ASC, pickup_year_qtr) AS w
  FROM g
)
SELECT service_type, 'best' AS kind, pickup_year_qtr, revenue_growth FROM r WHERE b = 1
UNION ALL
SELECT service_type, 'worst' AS kind, pickup_year_qtr, revenue_growth FROM r WHERE w = 1
