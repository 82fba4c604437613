-- uses: fact_fhv_trips
WITH rides AS (
    SELECT *, count(*) OVER (
        PARTITION BY pickup_locationid, dropoff_locationid ORDER BY pickup_datetime
        RANGE BETWEEN INTERVAL 300 SECONDS PRECEDING AND INTERVAL 300 SECONDS FOLLOWING
    ) AS nearby
    FROM (SELECT DISTINCT * FROM fact_fhv_trips WHERE pickup_datetime IS NOT NULL)
)
SELECT pickup_locationid, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS rides,
       count(*) FILTER (nearby > 1) AS poolable_rides,
       count(*) FILTER (sr_flag >= 1) AS shared_rides
FROM rides
GROUP BY ALL
