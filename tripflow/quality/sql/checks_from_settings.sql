-- uses: stg_fhv_trips, dim_zones, fact_trips
WITH declared(number, model, column_name, check_name, severity) AS (
    VALUES (1, 'stg_fhv_trips', 'tripid', 'unique', 'warn'),
           (2, 'stg_fhv_trips', 'dispatching_base_num', 'not_null', 'error'),
           (3, 'stg_fhv_trips', 'pickup_locationid', 'relationships', 'warn'),
           (4, 'stg_fhv_trips', 'affiliated_base_num', 'relationships', 'warn'),
           (5, 'dim_zones', 'locationid', 'unique', 'error'),
           (6, 'fact_trips', 'store_and_fwd_flag', 'accepted_values', 'warn'),
           (7, 'fact_trips', 'payment_type', 'accepted_values', 'warn')
), failing(number, value) AS (
    SELECT 1, tripid FROM stg_fhv_trips QUALIFY count(tripid) OVER (PARTITION BY tripid) > 1
    UNION ALL SELECT 2, NULL FROM stg_fhv_trips WHERE dispatching_base_num IS NULL
    UNION ALL SELECT 3, NULL FROM stg_fhv_trips
        ANTI JOIN dim_zones ON pickup_locationid = locationid WHERE pickup_locationid IS NOT NULL
    UNION ALL SELECT 4, NULL FROM stg_fhv_trips a
        ANTI JOIN stg_fhv_trips d ON a.affiliated_base_num = d.dispatching_base_num
        WHERE a.affiliated_base_num IS NOT NULL
    UNION ALL SELECT 5, locationid::VARCHAR FROM dim_zones
        QUALIFY count(locationid) OVER (PARTITION BY locationid) > 1
    UNION ALL SELECT 6, store_and_fwd_flag FROM fact_trips
        WHERE store_and_fwd_flag NOT IN ('Y', 'N')
    UNION ALL SELECT 7, payment_type::VARCHAR FROM fact_trips WHERE payment_type NOT IN (1, 2)
)
SELECT model, column_name, check_name, severity,
       if(check_name IN ('unique', 'accepted_values'), count(DISTINCT value), count(failing.number))
           AS failures,
       count(failing.number) AS failing_rows,
       if(failing_rows = 0, 'pass', severity) AS status
FROM declared
LEFT JOIN failing USING (number)
GROUP BY model, column_name, check_name, severity
