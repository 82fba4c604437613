-- Each non-empty field of a well-shaped line, with the types that it can be read as.
-- uses: split_lines
SELECT *,
       regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)') AS is_number,
       is_number AND NOT regexp_matches(field, '\..*[1-9]')
           AND try_cast(field AS BIGINT) IS NOT NULL AS is_whole,
       regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_cast(field AS TIMESTAMP)::VARCHAR IS NOT DISTINCT FROM field AS is_time
FROM (
    SELECT line_id, file_id, service, generate_subscripts(fields, 1) AS column_no,
           unnest(names) AS name, unnest(fields) AS field
    FROM split_lines
    WHERE shape_fault IS NULL
)
WHERE field <> ''
