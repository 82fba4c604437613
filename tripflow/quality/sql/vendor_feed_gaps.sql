-- uses: taxi_records
WITH active AS (
    SELECT DISTINCT service_type, vendorid, pickup_datetime::DATE AS active_day
    FROM taxi_records
    WHERE date_trunc('month', pickup_datetime) = file_month
)
SELECT service_type, vendorid,
       lag(active_day) OVER (PARTITION BY service_type, vendorid ORDER BY active_day) + 1
           AS gap_start,
       active_day - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS gap_days
FROM active
QUALIFY gap_days >= 1
