-- uses: stg_fhv_trips, known_zones
SELECT tripid, dispatching_base_num, affiliated_base_num, p.*, d.*,
       pickup_datetime, dropoff_datetime, sr_flag
FROM stg_fhv_trips
JOIN known_zones p(pickup_locationid, pickup_borough, pickup_zone) USING (pickup_locationid)
JOIN known_zones d(dropoff_locationid, dropoff_borough, dropoff_zone) USING (dropoff_locationid)
