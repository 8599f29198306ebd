-- Records per vendor over the delimited ride topic.
SELECT vendor_id, count(*) AS count FROM (@decode_delimited_rides@) GROUP BY 1
