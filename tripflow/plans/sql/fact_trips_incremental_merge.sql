-- The taxi facts with the file month of each surviving record.
-- uses: staged_trips, known_zones
SELECT tripid, vendorid, service_type, ratecodeid, p.*, d.*,
       staged_trips.* EXCLUDE (tripid, vendorid, service_type, ratecodeid,
                               pickup_locationid, dropoff_locationid)
FROM staged_trips
JOIN known_zones p(pickup_locationid, pickup_borough, pickup_zone) USING (pickup_locationid)
JOIN known_zones d(dropoff_locationid, dropoff_borough, dropoff_zone) USING (dropoff_locationid)
