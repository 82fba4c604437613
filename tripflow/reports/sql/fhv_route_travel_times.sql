-- uses: fact_fhv_trips
WITH routes AS (
    SELECT pickup_locationid, dropoff_locationid,
           count(*) AS trips, list_sort(list(duration)) AS durations
    FROM (
        SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration
        FROM fact_fhv_trips
    )
    WHERE duration BETWEEN 1 AND 21600
    GROUP BY ALL
)
SELECT pickup_locationid, dropoff_locationid, trips,
       durations[(trips + 1) // 2] AS median_seconds,
       durations[(9 * trips + 9) // 10] AS p90_seconds,
       (rank() OVER (PARTITION BY pickup_locationid ORDER BY p90_seconds DESC))::INTEGER
           AS slow_rank
FROM routes
