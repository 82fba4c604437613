-- uses: fact_fhv_trips
SELECT date_trunc('month', pickup_datetime)::DATE AS pickup_month, count(*) AS trips
FROM fact_fhv_trips
WHERE pickup_datetime IS NOT NULL
GROUP BY ALL
ORDER BY trips DESC, pickup_month
LIMIT 1
