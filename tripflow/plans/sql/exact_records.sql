-- Taxi records with decimal amounts, rounded from the digits that each double prints as.
-- uses: taxi_records
SELECT * REPLACE (
    try_cast(trip_distance::VARCHAR AS DECIMAL(38, 9)) AS trip_distance,
    try_cast(fare_amount::VARCHAR AS DECIMAL(38, 9)) AS fare_amount,
    try_cast(extra::VARCHAR AS DECIMAL(38, 9)) AS extra,
    try_cast(mta_tax::VARCHAR AS DECIMAL(38, 9)) AS mta_tax,
    try_cast(tip_amount::VARCHAR AS DECIMAL(38, 9)) AS tip_amount,
    try_cast(tolls_amount::VARCHAR AS DECIMAL(38, 9)) AS tolls_amount,
    try_cast(improvement_surcharge::VARCHAR AS DECIMAL(38, 9)) AS improvement_surcharge,
    try_cast(total_amount::VARCHAR AS DECIMAL(38, 9)) AS total_amount,
    try_cast(congestion_surcharge::VARCHAR AS DECIMAL(38, 9)) AS congestion_surcharge
)
FROM taxi_records
