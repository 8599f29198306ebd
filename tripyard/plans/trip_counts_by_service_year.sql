-- Trips per service and source-file year.
WITH r AS (
  SELECT 'yellow' AS service, CAST(regexp_extract(source_file, '(\d{4})-\d{2}', 1) AS INTEGER) AS source_year FROM yellow_trips
  UNION ALL SELECT 'green', CAST(regexp_extract(source_file, '(\d{4})-\d{2}', 1) AS INTEGER) FROM green_trips
  UNION ALL SELECT 'fhv', CAST(regexp_extract(source_file, '(\d{4})-\d{2}', 1) AS INTEGER) FROM fhv_trips
)
SELECT service, source_year, count(*) AS trips FROM r GROUP BY 1, 2
