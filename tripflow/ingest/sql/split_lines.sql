-- Each non-empty line of a listed file, with its unquoted fields and any fault in its shape.
SELECT *,
       string_split(lower(header_line), ',') AS names,
       [
           CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] AS fields,
       CASE
           WHEN line_text = header_line THEN 'second_header'
           WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
               OR len(fields) <> len(names) THEN 'bad_shape'
       END AS shape_fault
FROM csv_lines
JOIN csv_files USING (file_id)
WHERE line_text <> ''
