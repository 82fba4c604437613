-- uses: zone_month_totals
SELECT service_type, revenue_month,
       (row_number() OVER (
           PARTITION BY service_type, revenue_month ORDER BY revenue DESC, revenue_zone NULLS LAST
       ))::INTEGER AS place,
       revenue_zone, revenue,
       if(sum(revenue) OVER city > 0, revenue / sum(revenue) OVER city, NULL) AS revenue_share
FROM zone_month_totals
WHERE revenue IS NOT NULL
WINDOW city AS (PARTITION BY service_type, revenue_month)
QUALIFY place <= 5
