-- The five route sessions with the most trips.
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY trip_count DESC, session_start, PULocationID, DOLocationID) AS position,
         PULocationID, DOLocationID, session_start, trip_count
  FROM (@stream_route_sessions@)
) WHERE position <= 5
