-- uses: filled_fields
WITH header_columns AS (
    SELECT file_id,
           generate_subscripts(string_split(header_line, ','), 1) AS column_no,
           unnest(string_split(header_line, ',')) AS column_name
    FROM csv_files
)
SELECT file_id, column_no::INTEGER AS column_no, column_name,
       CASE
           WHEN bool_and(is_whole AND NOT contains(field, '.')) THEN 'bigint'
           WHEN bool_and(is_number) THEN 'double'
           WHEN bool_and(is_time) THEN 'timestamp_ntz'
           ELSE 'string'
       END AS inferred_type,
       count(field) AS filled_values
FROM header_columns
LEFT JOIN filled_fields USING (file_id, column_no)
GROUP BY ALL
