-- ingest_semicolon_exports: independent DuckDB statement of the same result.
WITH f AS (SELECT * FROM export_lines WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/persons/')),
h AS (SELECT file_name, list_transform(string_split(line, ';'), lambda x: lower(trim(x))) AS names FROM f WHERE line_no = 1),
d AS (SELECT file_name, line_no, list_transform(string_split(line, ';'), lambda x: trim(x)) AS cells FROM f WHERE line_no > 1 AND trim(line) <> ''),
e AS (SELECT d.file_name, d.line_no, h.names, d.cells, unnest(range(1, len(h.names) + 1)) AS i FROM d JOIN h USING (file_name))
SELECT split_part(file_name, '/', 1) AS dataset_id, file_name, line_no, cells[list_position(names, 'id')] AS participant,
  CASE WHEN regexp_full_match(trim(cells[list_position(names, 'day')]), '-?[0-9]+') THEN CAST(trim(cells[list_position(names, 'day')]) AS INTEGER) END AS day, CASE WHEN regexp_full_match(trim(cells[list_position(names, 'beep')]), '-?[0-9]+') THEN CAST(trim(cells[list_position(names, 'beep')]) AS INTEGER) END AS beep,
  names[i] AS item,
  CASE WHEN trim(cells[i]) NOT IN ('', '9998', '9999') AND regexp_full_match(trim(cells[i]), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(cells[i]) AS DOUBLE) END AS value
FROM e WHERE names[i] NOT IN ('id', 'day', 'beep')
