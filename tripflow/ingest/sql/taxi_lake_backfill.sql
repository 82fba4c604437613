-- uses: typed_lines
SELECT c.service, c.file_month, c.file_id,
       count(line_id) AS loaded_rows,
       (SELECT count(*) FROM csv_rejected_lines r WHERE r.file_id = c.file_id) AS rejected_lines,
       sum(passenger_count)::BIGINT AS passengers,
       sum(try_cast(total_amount::VARCHAR AS DECIMAL(38, 9))) AS total_amount,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM current_files c
LEFT JOIN typed_lines t ON t.file_id = c.file_id
WHERE c.service <> 'fhv'
GROUP BY c.service, c.file_month, c.file_id
