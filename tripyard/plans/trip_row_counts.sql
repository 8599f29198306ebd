-- Rows, rows with a vendor, rows in millions of the yellow table.
SELECT count(*) AS all_rows, count(VendorID) AS vendor_rows, count(*) / 1000000.0 AS all_rows_millions FROM yellow_trips
