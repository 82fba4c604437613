-- uses: typed_lines
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY line_id))::INTEGER AS row_no,
       line_id, pickup_datetime, dropoff_datetime, pulocationid, dolocationid
FROM typed_lines
QUALIFY row_no <= 100
