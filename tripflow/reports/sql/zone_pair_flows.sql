-- uses: fact_trips, fact_fhv_trips
WITH routes AS (
    SELECT pickup_locationid, dropoff_locationid,
           count(*) FILTER (service_type = 'Yellow') AS yellow_count,
           count(*) FILTER (service_type = 'Green') AS green_count,
           count(*) FILTER (service_type IS NULL) AS fhv_count,
           count(*) AS trips
    FROM (FROM fact_trips UNION ALL BY NAME FROM fact_fhv_trips)
    GROUP BY ALL
)
SELECT there.*, there.fhv_count / there.trips AS fhv_share,
       there.trips - coalesce(back.trips, 0) AS net_trips
FROM routes there
LEFT JOIN routes back
    ON back.pickup_locationid = there.dropoff_locationid
    AND back.dropoff_locationid = there.pickup_locationid
