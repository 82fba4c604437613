-- uses: ranked_records, known_zones, monthly_zone_revenue
WITH earlier_survivors AS (
    SELECT *
    FROM ranked_records
    WHERE file_month < (
        SELECT max(file_month)
        FROM (SELECT file_month FROM green_trips UNION SELECT file_month FROM yellow_trips)
    )
    QUALIFY place = min(place) OVER (PARTITION BY service_type, vendorid, pickup_datetime)
), earlier AS (
    SELECT p.zone_name AS revenue_zone,
           date_trunc('month', pickup_datetime)::TIMESTAMP AS revenue_month,
           service_type, count(*) AS old_trips, sum(total_amount) AS old_total
    FROM earlier_survivors
    JOIN known_zones p ON p.locationid = pickup_locationid
    JOIN known_zones d ON d.locationid = dropoff_locationid
    GROUP BY ALL
)
SELECT coalesce(o.revenue_zone, n.revenue_zone) AS revenue_zone,
       coalesce(o.revenue_month, n.revenue_month) AS revenue_month,
       coalesce(o.service_type, n.service_type) AS service_type,
       CASE
           WHEN old_trips IS NULL THEN 'insert'
           WHEN total_monthly_trips IS NULL THEN 'delete'
           ELSE 'update'
       END AS change_type,
       old_trips, total_monthly_trips AS new_trips,
       old_total, revenue_monthly_total_amount AS new_total
FROM earlier o
FULL JOIN monthly_zone_revenue n
    ON o.revenue_zone IS NOT DISTINCT FROM n.revenue_zone
    AND o.revenue_month IS NOT DISTINCT FROM n.revenue_month
    AND o.service_type = n.service_type
WHERE old_trips IS DISTINCT FROM new_trips OR old_total IS DISTINCT FROM new_total
