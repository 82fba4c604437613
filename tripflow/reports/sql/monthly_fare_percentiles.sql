-- uses: fact_trips
SELECT service_type, pickup_month, trips,
       fares[(50 * trips + 99) // 100] AS p50,
       fares[(90 * trips + 99) // 100] AS p90,
       fares[(99 * trips + 99) // 100] AS p99
FROM (
    SELECT service_type, date_trunc('month', pickup_datetime)::DATE AS pickup_month,
           count(*) AS trips, list_sort(list(fare_amount)) AS fares
    FROM fact_trips
    WHERE pickup_datetime IS NOT NULL AND fare_amount > 0
    GROUP BY ALL
)
