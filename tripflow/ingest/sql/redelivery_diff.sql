-- uses: typed_lines
WITH pairs AS (
    SELECT file_id, service, file_month,
           lag(file_id) OVER (PARTITION BY service, file_month ORDER BY file_id) AS previous_file_id
    FROM csv_files
    QUALIFY previous_file_id IS NOT NULL
), copies AS (
    SELECT file_id, struct_pack(*COLUMNS(* EXCLUDE (line_id, file_id, is_current))) AS record,
           count(*) AS n
    FROM typed_lines
    GROUP BY ALL
), sizes AS (
    SELECT *,
           (SELECT coalesce(sum(least(a.n, b.n)), 0)::BIGINT
            FROM copies a JOIN copies b ON a.record IS NOT DISTINCT FROM b.record
            WHERE a.file_id = p.previous_file_id AND b.file_id = p.file_id) AS kept_rows,
           (SELECT count(*) FROM typed_lines t WHERE t.file_id = p.file_id) AS rows_now,
           (SELECT count(*) FROM typed_lines t WHERE t.file_id = p.previous_file_id) AS rows_before
    FROM pairs p
)
SELECT file_id, previous_file_id, service, file_month, kept_rows,
       rows_now - kept_rows AS added_rows, rows_before - kept_rows AS removed_rows
FROM sizes
