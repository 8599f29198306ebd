-- Yellow trips with a zero fare.
SELECT count(*) AS trips FROM yellow_trips WHERE fare_amount = 0
