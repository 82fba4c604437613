-- uses: ranked_records
WITH months AS (
    SELECT 'Green' AS service_type, file_month FROM green_trips
    UNION SELECT 'Yellow', file_month FROM yellow_trips
), staged AS (
    SELECT *
    FROM ranked_records
    QUALIFY place =
        min(place) OVER (PARTITION BY service_type, file_month, vendorid, pickup_datetime)
)
SELECT service_type, file_month,
       count(vendorid) AS staged_rows,
       count(pickup_locationid) - count(p.locationid) AS orphan_pickups,
       count(dropoff_locationid) - count(d.locationid) AS orphan_dropoffs,
       count(*) FILTER (payment_type NOT BETWEEN 1 AND 6) AS bad_payments,
       CASE
           WHEN service_type = 'Green' AND orphan_dropoffs > 0 THEN 'error'
           WHEN orphan_pickups + orphan_dropoffs + bad_payments > 0 THEN 'warn'
           ELSE 'pass'
       END AS status,
       if(status = 'error', 0, staged_rows) AS published_rows
FROM months
LEFT JOIN staged USING (service_type, file_month)
LEFT JOIN taxi_zones p ON p.locationid = pickup_locationid
LEFT JOIN taxi_zones d ON d.locationid = dropoff_locationid
GROUP BY service_type, file_month
