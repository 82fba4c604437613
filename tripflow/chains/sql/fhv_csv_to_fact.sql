-- uses: fhv_lake_backfill as fhv_trips, fact_fhv_trips
SELECT * FROM fact_fhv_trips
