-- uses: monthly_zone_revenue, orphan_locations, invalid_payment_types
WITH failing AS (
    SELECT service_type, 'tripid' AS column_name, 'unique' AS check_name
    FROM staged_trips GROUP BY service_type, tripid HAVING count(tripid) > 1
    UNION ALL SELECT service_type, 'tripid', 'not_null' FROM staged_trips WHERE tripid IS NULL
    UNION ALL SELECT service_type, column_name, 'relationships' FROM orphan_locations
    UNION ALL SELECT service_type, 'payment_type', 'accepted_values' FROM invalid_payment_types
), declared AS (
    SELECT unnest(['Green', 'Yellow']) AS service_type, *
    FROM (VALUES ('tripid', 'unique'), ('tripid', 'not_null'),
                 ('pickup_locationid', 'relationships'), ('dropoff_locationid', 'relationships'),
                 ('payment_type', 'accepted_values')) AS checks(column_name, check_name)
), counted AS (
    SELECT 'stg_' || lower(service_type) || '_trips' AS model, column_name, check_name,
           if(service_type = 'Green' AND column_name = 'dropoff_locationid', 'error', 'warn')
               AS severity,
           count(failing.check_name) AS failures
    FROM declared
    LEFT JOIN failing USING (service_type, column_name, check_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount', 'not_null', 'error', count(*)
    FROM monthly_zone_revenue
    WHERE revenue_monthly_total_amount IS NULL
)
SELECT *, if(failures = 0, 'pass', severity) AS status FROM counted
