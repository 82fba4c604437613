-- uses: zone_month_totals
SELECT t.*, m.revenue AS prior_month_revenue, y.revenue AS prior_year_revenue,
       if(m.revenue > 0, (t.revenue - m.revenue) / m.revenue, NULL) AS month_growth,
       if(y.revenue > 0, (t.revenue - y.revenue) / y.revenue, NULL) AS year_growth
FROM zone_month_totals t
LEFT JOIN zone_month_totals m
    ON m.revenue_zone IS NOT DISTINCT FROM t.revenue_zone AND m.service_type = t.service_type
    AND m.revenue_month + INTERVAL 1 MONTH = t.revenue_month
LEFT JOIN zone_month_totals y
    ON y.revenue_zone IS NOT DISTINCT FROM t.revenue_zone AND y.service_type = t.service_type
    AND y.revenue_month + INTERVAL 12 MONTH = t.revenue_month
