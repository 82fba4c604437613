-- uses: cleaned_rides
WITH months AS (
    SELECT dispatcher AS base_num, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           count(*) AS trips,
           count(*) FILTER (sr_flag >= 1) AS shared_trips,
           count(DISTINCT pickup_datetime::DATE) AS active_days,
           count(DISTINCT dispatching_base_num) AS spellings
    FROM cleaned_rides
    WHERE dispatcher <> '' AND pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN row_number() OVER history = 1 THEN 'new'
           WHEN lag(pickup_month) OVER history + INTERVAL 1 MONTH = pickup_month THEN 'continuing'
           ELSE 'returning'
       END AS status
FROM months
WINDOW history AS (PARTITION BY base_num ORDER BY pickup_month)
