-- uses: raw_trips, known_zones
SELECT locationid, date_trunc('hour', pickup) AS hour_start, borough,
       count(*) FILTER (service = 'yellow') AS yellow_count,
       count(*) FILTER (service = 'green') AS green_count,
       count(*) FILTER (service = 'fhv') AS fhv_count
FROM raw_trips
JOIN known_zones ON locationid = pulocationid
WHERE pickup IS NOT NULL
GROUP BY ALL
