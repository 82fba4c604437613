-- uses: staged_trips
SELECT service_type, vendorid, pickup_datetime, column_name, locationid
FROM staged_trips UNPIVOT (locationid FOR column_name IN (pickup_locationid, dropoff_locationid))
ANTI JOIN taxi_zones USING (locationid)
