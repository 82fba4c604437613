-- uses: staged_trips
SELECT service_type, payment_type, count(*) AS trips
FROM staged_trips
WHERE payment_type NOT BETWEEN 1 AND 6
GROUP BY ALL
