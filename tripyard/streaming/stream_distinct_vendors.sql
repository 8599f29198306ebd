-- Distinct non-null vendors in the delimited ride topic.
SELECT DISTINCT vendor_id FROM (@decode_delimited_rides@) WHERE vendor_id IS NOT NULL
