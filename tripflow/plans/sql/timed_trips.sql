-- The taxi facts with their duration in seconds.
-- uses: fact_trips
SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) AS duration FROM fact_trips
