-- uses: fact_trips
SELECT service_type, vendorid, pickup_datetime, total_amount,
       coalesce(list_sum([fare_amount, extra, mta_tax, tip_amount, tolls_amount,
                          improvement_surcharge, congestion_surcharge]), 0) AS charges,
       total_amount - charges AS gap,
       CASE
           WHEN total_amount IS NULL THEN 'missing_total'
           WHEN gap = -congestion_surcharge THEN 'congestion_left_out'
           ELSE 'other'
       END AS cause
FROM fact_trips
WHERE total_amount IS NULL OR abs(gap) >= 0.01
