-- uses: loaded_lines
SELECT d.service, name AS column_name,
       count(f[name]) AS filled_values,
       count(*) FILTER (f[name]::DOUBLE <> floor(f[name]::DOUBLE)) AS fractional_values,
       if(fractional_values = 0, 'bigint', 'double') AS narrowed_type
FROM declared_columns d
LEFT JOIN loaded_lines l ON l.service = d.service AND is_current
WHERE data_type IN ('bigint', 'double') AND d.service IN (SELECT service FROM csv_files)
GROUP BY d.service, name
