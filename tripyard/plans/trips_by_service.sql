-- Rows and trip ids per service in the trip facts.
SELECT service_type, count(*) AS trips, count(tripid) AS trip_ids FROM (@trip_facts@) GROUP BY 1
