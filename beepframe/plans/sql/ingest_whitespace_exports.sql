-- ingest_whitespace_exports: independent DuckDB statement of the same result.
WITH f AS (
  SELECT file_name, line_no, regexp_split_to_array(trim(line), '\s+') AS fs FROM export_lines WHERE suffix(file_name, '.dat') AND trim(line) <> ''
), ok AS (SELECT * FROM f WHERE len(string_split(fs[2], '.')) = 2),
e AS (SELECT *, unnest(range(3, len(fs) + 1)) AS i FROM ok)
SELECT split_part(file_name, '/', 1) AS dataset_id, file_name, line_no, fs[1] AS participant,
  CASE WHEN regexp_full_match(trim(split_part(fs[2], '.', 1)), '-?[0-9]+') THEN CAST(trim(split_part(fs[2], '.', 1)) AS INTEGER) END AS day, CASE WHEN regexp_full_match(trim(split_part(fs[2], '.', 2)), '-?[0-9]+') THEN CAST(trim(split_part(fs[2], '.', 2)) AS INTEGER) END AS beep,
  'v' || (i - 2) AS item,
  CASE WHEN trim(fs[i]) <> '.' AND regexp_full_match(trim(fs[i]), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(fs[i]) AS DOUBLE) END AS value
FROM e
