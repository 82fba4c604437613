-- uses: loaded_lines
WITH requested AS (
    SELECT service, make_date(year, unnest(range(1, 13)), 1) AS file_month
    FROM (VALUES ('yellow', 2019), ('fhv', 2021), ('green', 2020), ('fhv', 2019)) t(service, year)
), counted AS (
    SELECT service, file_month, file_id,
           (SELECT count(*) FROM csv_rejected_lines r WHERE r.file_id = c.file_id)
               AS rejected_lines,
           (SELECT count(*) FROM loaded_lines l WHERE l.file_id = c.file_id) AS lake_rows
    FROM current_files c
)
SELECT service, file_month, file_id,
       CASE WHEN file_id IS NULL THEN 'absent' WHEN lake_rows = 0 THEN 'empty' ELSE 'loaded' END
           AS month_status,
       rejected_lines, lake_rows, lake_rows AS warehouse_rows,
       CASE count(file_id) OVER (PARTITION BY service, year(file_month))
           WHEN 0 THEN 'failed' WHEN 12 THEN 'complete' ELSE 'incomplete'
       END AS request_status
FROM requested
LEFT JOIN counted USING (service, file_month)
