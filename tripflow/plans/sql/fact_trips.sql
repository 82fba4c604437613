-- uses: fact_trips_incremental_merge
SELECT * EXCLUDE (file_month) FROM fact_trips_incremental_merge
