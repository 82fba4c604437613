-- The total revenue of each zone name, month and service, without undated trips.
-- uses: monthly_zone_revenue
SELECT revenue_zone, revenue_month, service_type, revenue_monthly_total_amount AS revenue
FROM monthly_zone_revenue
WHERE revenue_month IS NOT NULL
