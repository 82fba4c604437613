-- The raw rows of the three feeds side by side.
SELECT 'green' AS service, lpep_pickup_datetime AS pickup, * FROM green_trips
UNION ALL BY NAME SELECT 'yellow' AS service, tpep_pickup_datetime AS pickup, * FROM yellow_trips
UNION ALL BY NAME SELECT 'fhv' AS service, pickup_datetime AS pickup, * FROM fhv_trips
