-- uses: ranked_records
WITH every_row AS (
    SELECT service_type, file_month, if(place > 1, 'duplicate', NULL) AS dropped_as,
           pickup_locationid, dropoff_locationid
    FROM ranked_records
    UNION ALL
    SELECT 'Green', file_month, 'no vendor', NULL, NULL FROM green_trips WHERE vendorid IS NULL
    UNION ALL
    SELECT 'Yellow', file_month, 'no vendor', NULL, NULL FROM yellow_trips WHERE vendorid IS NULL
    UNION ALL
    SELECT 'FHV', file_month, NULL, pulocationid, dolocationid FROM fhv_trips
), fates AS (
    SELECT service_type, file_month,
           CASE
               WHEN dropped_as IS NOT NULL THEN dropped_as
               WHEN pickup_locationid IS NULL OR dropoff_locationid IS NULL THEN 'null'
               WHEN p.locationid IS NULL OR d.locationid IS NULL THEN 'orphan'
               WHEN p.borough <> 'Unknown' AND d.borough <> 'Unknown' THEN 'fact'
               ELSE 'unknown'
           END AS fate
    FROM every_row
    LEFT JOIN taxi_zones p ON p.locationid = pickup_locationid
    LEFT JOIN taxi_zones d ON d.locationid = dropoff_locationid
)
SELECT service_type, file_month, count(*) AS raw_rows,
       count(*) FILTER (fate = 'no vendor') AS no_vendor,
       count(*) FILTER (fate = 'duplicate') AS duplicates,
       count(*) FILTER (fate = 'null') AS null_location,
       count(*) FILTER (fate = 'orphan') AS orphan_location,
       count(*) FILTER (fate = 'unknown') AS unknown_zone,
       count(*) FILTER (fate = 'fact') AS fact_rows
FROM fates
GROUP BY ALL
