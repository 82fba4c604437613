-- uses: stg_green_trips, stg_yellow_trips, dim_zones, fact_fhv_trips, monthly_zone_revenue
SELECT 'stg_green_trips' AS model, 'view' AS stored_as, count(*) AS row_count FROM stg_green_trips
UNION ALL SELECT 'stg_yellow_trips', 'view', count(*) FROM stg_yellow_trips
UNION ALL SELECT 'stg_fhv_trips', 'view', count(*) FROM stg_fhv_trips
UNION ALL SELECT 'dim_zones', 'table', count(*) FROM dim_zones
UNION ALL SELECT 'fact_trips', 'table', count(*) FROM fact_trips
UNION ALL SELECT 'fact_fhv_trips', 'table', count(*) FROM fact_fhv_trips
UNION ALL SELECT 'monthly_zone_revenue', 'table', count(*) FROM monthly_zone_revenue
