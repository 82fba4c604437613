-- uses: loaded_lines
WITH first_seen AS (
    SELECT service, name, min(file_month) AS first_month
    FROM (SELECT *, unnest(string_split(lower(header_line), ',')) AS name FROM current_files)
    GROUP BY ALL
), measured AS (
    SELECT file_id, name, count(*) AS filled_values,
           CASE any_value(data_type)
               WHEN 'bigint' THEN count(DISTINCT try_cast(field AS BIGINT))
               WHEN 'double' THEN count(DISTINCT try_cast(field AS DOUBLE))
               ELSE count(DISTINCT field)
           END AS distinct_values
    FROM filled_fields
    LEFT JOIN declared_columns USING (service, name)
    SEMI JOIN loaded_lines USING (line_id)
    GROUP BY file_id, name
)
SELECT service, file_month, name AS column_name, first_month,
       list_contains(string_split(lower(header_line), ','), name) AS in_header,
       (SELECT count(*) FROM loaded_lines l WHERE l.file_id = c.file_id) AS row_count,
       coalesce(filled_values, 0) AS filled_values,
       coalesce(distinct_values, 0) AS distinct_values
FROM current_files c
JOIN first_seen USING (service)
LEFT JOIN measured USING (file_id, name)
