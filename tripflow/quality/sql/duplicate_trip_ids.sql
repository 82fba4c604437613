-- uses: fact_trips, fact_fhv_trips
SELECT model, tripid, count(*) AS copies
FROM (
    SELECT 'fact_trips' AS model, tripid FROM fact_trips
    UNION ALL SELECT 'fact_fhv_trips', tripid FROM fact_fhv_trips
)
GROUP BY ALL
HAVING copies > 1
