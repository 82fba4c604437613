-- uses: fact_trips
WITH calendar AS (
    SELECT service_type,
           unnest(generate_series(file_month, last_day(file_month), INTERVAL 1 DAY))::DATE
               AS pickup_date
    FROM (
        SELECT 'Green' AS service_type, file_month FROM green_trips
        UNION SELECT 'Yellow', file_month FROM yellow_trips
    )
), daily AS (
    SELECT service_type, pickup_datetime::DATE AS taken, count(*) AS n FROM fact_trips GROUP BY ALL
)
SELECT service_type, pickup_date,
       sum(if(taken = pickup_date, n, 0))::BIGINT AS trips,
       sum(if(pickup_date - taken BETWEEN 0 AND 6, n, 0)) / 7 AS avg_7_days,
       sum(if(taken <= pickup_date AND year(taken) = year(pickup_date), n, 0))::BIGINT
           AS year_to_date,
       56 * trips < sum(if(pickup_date - taken BETWEEN 1 AND 28, n, 0)) AS is_dip
FROM calendar
LEFT JOIN daily USING (service_type)
GROUP BY service_type, pickup_date
