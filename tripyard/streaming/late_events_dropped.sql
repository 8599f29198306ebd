-- Events dropped for a window already closed by the watermark (largest earlier event time minus 1 s), in broker order.
WITH e AS (
  SELECT c.*, m."timestamp" AS ts
  FROM (@stream_event_copy@) c
  JOIN (SELECT DISTINCT "partition", "offset", "timestamp" FROM event_messages) m USING ("partition", "offset")
  WHERE c.event_timestamp IS NOT NULL
),
w AS (
  SELECT *, max(event_timestamp) OVER (ORDER BY ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 SECOND AS watermark
  FROM e
)
SELECT count(*) FILTER (WHERE time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE <= watermark) AS dropped,
       count(*) FILTER (WHERE NOT coalesce(time_bucket(INTERVAL 1 MINUTE, event_timestamp) + INTERVAL 1 MINUTE <= watermark, false)) AS kept
FROM w
