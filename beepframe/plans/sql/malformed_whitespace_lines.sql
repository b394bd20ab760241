-- malformed_whitespace_lines: independent DuckDB statement of the same result.
SELECT split_part(file_name, '/', 1) AS dataset_id, file_name, line_no, line FROM export_lines
WHERE suffix(file_name, '.dat') AND trim(line) <> ''
  AND coalesce(len(string_split(regexp_split_to_array(trim(line), '\s+')[2], '.')), 0) <> 2
