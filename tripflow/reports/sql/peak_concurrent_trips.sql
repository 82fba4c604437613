-- uses: timed_trips
WITH steps AS (
    SELECT service_type, unnest([pickup_datetime, dropoff_datetime]) AS instant,
           unnest([1, -1]) AS step
    FROM timed_trips
    WHERE duration > 0
), at_pickups AS (
    SELECT service_type, instant::DATE AS pickup_date,
           (sum(step) OVER (PARTITION BY service_type ORDER BY instant))::BIGINT AS peak_trips,
           instant AS peak_time
    FROM steps
    QUALIFY step = 1
)
SELECT *
FROM at_pickups
QUALIFY row_number() OVER (
    PARTITION BY service_type, pickup_date ORDER BY peak_trips DESC, peak_time
) = 1
