WITH pauses AS (
    SELECT dispatching_base_num, pickup_datetime,
           date_diff('second', lag(pickup_datetime) OVER in_order, pickup_datetime) AS pause
    FROM fhv_trips
    WHERE dispatching_base_num IS NOT NULL AND pickup_datetime IS NOT NULL
    WINDOW in_order AS (PARTITION BY dispatching_base_num ORDER BY pickup_datetime)
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800)
                  OVER (PARTITION BY dispatching_base_num ORDER BY pickup_datetime) AS session_no
    FROM pauses
)
SELECT dispatching_base_num, min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup, count(*) AS trips
FROM numbered
GROUP BY dispatching_base_num, session_no
