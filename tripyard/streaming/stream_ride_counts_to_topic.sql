-- Sliding per-vendor counts as delimited messages keyed by vendor.
SELECT CAST(vendor_id AS VARCHAR) AS "key",
       strftime(window_start, '%Y-%m-%d %H:%M:%S') || ', ' || strftime(window_end, '%Y-%m-%d %H:%M:%S') || ', ' ||
       coalesce(CAST(vendor_id AS VARCHAR), '') || ', ' || CAST(count AS VARCHAR) AS value
FROM (@stream_vendor_sliding_counts@)
