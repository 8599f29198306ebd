-- Every yellow trip as a delimited message keyed by vendor; nulls as empty fields.
SELECT CAST(VendorID AS VARCHAR) AS "key",
       coalesce(CAST(VendorID AS VARCHAR), '') || ', ' || strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') || ', ' ||
       strftime(tpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') || ', ' || coalesce(CAST(passenger_count AS VARCHAR), '') || ', ' ||
       coalesce(CAST(trip_distance AS VARCHAR), '') || ', ' || coalesce(CAST(payment_type AS VARCHAR), '') || ', ' ||
       coalesce(CAST(total_amount AS VARCHAR), '') AS value
FROM yellow_trips
