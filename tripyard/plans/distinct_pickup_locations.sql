-- Exact distinct yellow pickup locations.
SELECT count(DISTINCT PULocationID) AS locations FROM yellow_trips
