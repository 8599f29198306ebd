-- The rarest yellow pickup location (ties to the smallest id) and its zone name.
WITH c AS (SELECT PULocationID, count(*) AS trips FROM yellow_trips WHERE PULocationID IS NOT NULL GROUP BY 1
           ORDER BY trips, PULocationID LIMIT 1)
SELECT c.PULocationID, c.trips, z.zone FROM c LEFT JOIN taxi_zones z ON c.PULocationID = z.locationid
