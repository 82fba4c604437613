-- uses: loaded_lines
SELECT *,
       if(newer_versions <= 1, rows_before, 0) AS rows_after_first,
       if(newer_versions = 0, rows_before, 0) AS rows_after_second,
       rows_after_second AS visible_rows
FROM (
    SELECT file_id, service, file_month,
           (rank() OVER (PARTITION BY service, file_month ORDER BY file_id DESC) - 1)::INTEGER
               AS newer_versions,
           (SELECT count(*) FROM loaded_lines l WHERE l.file_id = c.file_id) AS rows_before
    FROM csv_files c
)
