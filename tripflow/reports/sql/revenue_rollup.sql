-- uses: fact_trips
SELECT CASE grouping(service_type, pickup_borough, pickup_zone)
           WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'service' ELSE 'all'
       END AS grain,
       service_type, pickup_borough, pickup_zone,
       count(*) AS trips, sum(total_amount) AS revenue, sum(tip_amount) AS tips
FROM fact_trips
GROUP BY ROLLUP (service_type, pickup_borough, pickup_zone)
