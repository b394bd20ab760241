-- stack_participant_files: independent DuckDB statement of the same result.
WITH f AS (SELECT * FROM export_lines WHERE regexp_full_match(file_name, '[^/]+/persons/[^/]+\.csv')),
h AS (SELECT file_name, list_transform(string_split(line, ','), lambda x: regexp_replace(trim(x), '^"|"$', '', 'g')) AS names FROM f WHERE line_no = 1),
d AS (SELECT file_name, line_no, string_split(line, ',') AS cells FROM f WHERE line_no > 1 AND trim(line) <> ''),
e AS (SELECT d.*, h.names, unnest(range(2, len(h.names) + 1)) AS i FROM d JOIN h USING (file_name))
SELECT split_part(file_name, '/', 1) AS dataset_id,
  replace(regexp_extract(file_name, '/persons/([^/]+)\.csv$', 1), '_at_', '@') AS participant, file_name, line_no,
  coalesce(
    try_strptime(regexp_extract(trim(cells[1]), '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S'),
    try_strptime(regexp_extract(trim(cells[1]), '^(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2})', 1), '%m/%d/%Y %H:%M'),
    try_strptime(regexp_extract(trim(cells[1]), '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})', 1), '%Y-%m-%dT%H:%M:%S')) AS created,
  names[i] AS item,
  CASE WHEN regexp_full_match(trim(cells[i]), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim(cells[i]) AS DOUBLE) END AS value
FROM e
