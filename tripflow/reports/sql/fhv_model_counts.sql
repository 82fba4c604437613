-- uses: fact_fhv_trips
SELECT (SELECT count(*) FROM stg_fhv_trips) AS staged_trips,
       (SELECT count(*) FROM fact_fhv_trips) AS known_zone_trips
