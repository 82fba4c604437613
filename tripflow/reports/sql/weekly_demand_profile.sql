-- uses: fact_trips
WITH dated AS (
    SELECT service_type, pickup_borough,
           (isodow(pickup_datetime) - 1) * 24 + hour(pickup_datetime) AS hour_no
    FROM fact_trips
    WHERE pickup_datetime IS NOT NULL
), weeks AS (
    SELECT *, unnest(range(168)) AS hour_no
    FROM (SELECT service_type, pickup_borough, count(*) AS total FROM dated GROUP BY ALL)
)
SELECT service_type, pickup_borough,
       (hour_no // 24 + 1)::INTEGER AS weekday_no, (hour_no % 24)::INTEGER AS pickup_hour,
       count(dated.hour_no) AS trips, trips / max(total) AS week_share
FROM weeks
LEFT JOIN dated USING (service_type, pickup_borough, hour_no)
GROUP BY service_type, pickup_borough, hour_no
