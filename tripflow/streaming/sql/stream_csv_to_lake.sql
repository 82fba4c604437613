-- uses: typed_lines
SELECT c.file_id, c.service, c.file_month,
       count(line_id) AS loaded_rows,
       (SELECT count(*) FROM csv_rejected_lines r WHERE r.file_id = c.file_id) AS rejected_lines,
       min(pickup_datetime) AS first_pickup,
       max(pickup_datetime) AS last_pickup
FROM csv_files c
LEFT JOIN typed_lines t ON t.file_id = c.file_id
GROUP BY c.file_id, c.service, c.file_month
