-- High-volume trips of licence HL0103.
SELECT pickup_datetime, dropoff_datetime, PULocationID, DOLocationID FROM hvfhv_trips WHERE hvfhs_license_num = 'HL0103'
