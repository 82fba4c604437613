-- uses: taxi_records
SELECT service_type, vendorid, pickup_datetime, dropoff_datetime,
       pickup_locationid AS pulocationid, dropoff_locationid AS dolocationid,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount > 0) AS charges,
       count(*) FILTER (total_amount < 0) AS reversals,
       greatest(reversals - charges, 0) AS unmatched_reversals
FROM taxi_records
WHERE pickup_datetime IS NOT NULL AND isfinite(total_amount) AND total_amount <> 0
GROUP BY ALL
HAVING reversals > 0
