-- uses: monthly_zone_revenue
SELECT revenue_zone, revenue_month, service_type, total_monthly_trips
FROM monthly_zone_revenue
WHERE revenue_monthly_total_amount IS NULL
