-- uses: fact_trips
SELECT service_type, count(*) AS trips, 100 * trips / sum(trips) OVER () AS trip_percent
FROM fact_trips
GROUP BY service_type
