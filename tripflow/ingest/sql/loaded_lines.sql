-- Each line that loads, with a map from its service's columns to their filled fields.
-- uses: csv_rejected_lines, current_files
WITH records AS (
    SELECT line_id, map_from_entries(list((name, field))) AS f
    FROM filled_fields
    JOIN declared_columns USING (service, name)
    ANTI JOIN csv_rejected_lines USING (line_id)
    GROUP BY line_id
)
SELECT line_id, file_id, service, file_month, f,
       file_id IN (SELECT file_id FROM current_files) AS is_current
FROM split_lines
LEFT JOIN records USING (line_id)
ANTI JOIN csv_rejected_lines USING (line_id)
