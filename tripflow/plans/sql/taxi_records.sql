-- The raw rows of both taxi services that have a vendor, under standard names.
SELECT * RENAME (pulocationid AS pickup_locationid, dolocationid AS dropoff_locationid)
FROM (
    SELECT 'Green' AS service_type,
           * RENAME (lpep_pickup_datetime AS pickup_datetime,
                     lpep_dropoff_datetime AS dropoff_datetime)
    FROM green_trips
    UNION ALL BY NAME
    SELECT 'Yellow' AS service_type, 1::BIGINT AS trip_type,
           * RENAME (tpep_pickup_datetime AS pickup_datetime,
                     tpep_dropoff_datetime AS dropoff_datetime)
    FROM yellow_trips
)
WHERE vendorid IS NOT NULL
