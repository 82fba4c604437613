-- uses: fact_trips
WITH routes AS (
    SELECT pickup_locationid, dropoff_locationid,
           list_sort(list(fare_amount)) AS fares,
           fares[(count(*) + 3) // 4] AS q1,
           fares[(3 * count(*) + 3) // 4] AS q3
    FROM fact_trips
    WHERE fare_amount > 0
    GROUP BY pickup_locationid, dropoff_locationid
    HAVING count(*) >= 10
)
SELECT service_type, vendorid, pickup_datetime, pickup_locationid, dropoff_locationid,
       fare_amount, q1, q3
FROM fact_trips
JOIN routes USING (pickup_locationid, dropoff_locationid)
WHERE fare_amount > 0 AND 2 * fare_amount NOT BETWEEN 5 * q1 - 3 * q3 AND 5 * q3 - 3 * q1
