-- uses: filled_fields, declared_columns
WITH misfits AS (
    SELECT line_id, arg_min(name, column_no) AS column_name
    FROM filled_fields
    JOIN declared_columns USING (service, name)
    WHERE NOT CASE data_type
        WHEN 'bigint' THEN is_whole WHEN 'double' THEN is_number WHEN 'timestamp_ntz' THEN is_time
    END
    GROUP BY line_id
)
SELECT line_id, file_id, coalesce(shape_fault, 'bad_value') AS reason, column_name, line_text
FROM split_lines
LEFT JOIN misfits USING (line_id)
WHERE shape_fault IS NOT NULL OR column_name IS NOT NULL
