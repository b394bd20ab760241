-- clean_study_exports: independent DuckDB statement of the same result.
WITH lines AS (
  SELECT *, split_part(file_name, '/', 1) AS dataset_id, CASE
    WHEN suffix(file_name, '.dat') THEN 'dat' WHEN suffix(file_name, '.txt') THEN 'txt'
    WHEN regexp_full_match(file_name, '[^/]+/persons/[^/]+\.csv') THEN 'person'
    WHEN suffix(file_name, '.csv') AND NOT contains(file_name, '/persons/') THEN 'csv' END AS kind
  FROM export_lines
),
heads AS (
  SELECT file_name, dataset_id, kind, 1 AS head, string_split(line, CASE kind WHEN 'csv' THEN ';' ELSE ',' END) AS cells
  FROM lines WHERE kind IN ('csv', 'person') AND line_no = 1
  UNION ALL
  SELECT file_name, dataset_id, kind, max(line_no), string_split(arg_max(line, line_no), ',') FROM lines WHERE kind = 'txt' GROUP BY ALL
),
cells AS (
  SELECT file_name, dataset_id, kind, head, i AS position, replace(trim(cells[i]), '"', '') AS original
  FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM heads)
),
texts AS (SELECT original AS t FROM cells UNION SELECT description FROM coding_sheet UNION SELECT name FROM coding_sheet),
snake AS (
  SELECT t, trim(regexp_replace(lower(regexp_replace(regexp_replace(
    replace(replace(strip_accents(t), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '_') AS s
  FROM texts
),
clean AS (SELECT t, CASE WHEN regexp_matches(s, '^[0-9]') THEN 'x' || s ELSE s END AS c FROM snake),
named AS (
  SELECT * EXCLUDE (c, n), CASE WHEN n = 1 THEN c ELSE c || '_' || n END AS clean
  FROM (SELECT cells.*, c, row_number() OVER (PARTITION BY file_name, c ORDER BY position) AS n FROM cells JOIN clean ON t = original)
),
failed AS (
  SELECT dataset_id FROM coding_sheet JOIN clean ON t = name GROUP BY dataset_id
  HAVING count(DISTINCT name) FILTER (name IN ('id', 'day', 'beep')) < 3 OR bool_or(c <> name)
),
sheet AS (
  SELECT dataset_id, name, pos, 0 AS rank, name AS clean, transformation, answer_categories FROM coding_sheet
  UNION ALL
  SELECT dataset_id, name, pos, 1, c, transformation, answer_categories FROM coding_sheet JOIN clean ON t = description WHERE trim(description) <> ''
),
items AS (
  SELECT dataset_id, clean, name, lower(trim(transformation)) = 'reverse coded' AS rev, trim(answer_categories) AS cats
  FROM sheet QUALIFY row_number() OVER (PARTITION BY dataset_id, clean ORDER BY rank, pos) = 1
),
headed AS (
  SELECT l.dataset_id, l.file_name, l.line_no, l.kind, n.position, n.clean,
    string_split(l.line, CASE l.kind WHEN 'csv' THEN ';' ELSE ',' END) AS fs, k.id_at, k.day_at, k.beep_at
  FROM lines l JOIN named n USING (file_name)
  JOIN (
    SELECT file_name, min(position) FILTER (key = 'id') AS id_at, min(position) FILTER (key = 'day') AS day_at, min(position) FILTER (key = 'beep') AS beep_at
    FROM (SELECT *, CASE kind WHEN 'csv' THEN lower(original) ELSE original END AS key FROM named) GROUP BY file_name
  ) k USING (file_name)
  WHERE l.line_no <> n.head AND (l.kind = 'txt' OR trim(l.line) <> '') AND CASE l.kind
    WHEN 'person' THEN n.position > 1 WHEN 'csv' THEN lower(n.original) NOT IN ('id', 'day', 'beep') ELSE n.original NOT IN ('id', 'day', 'beep') END
),
created AS (
  SELECT file_name, line_no, coalesce(
    try_strptime(regexp_extract(c, '^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})', 1), '%Y-%m-%d %H:%M:%S'),
    try_strptime(regexp_extract(c, '^(\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2})', 1), '%m/%d/%Y %H:%M'),
    try_strptime(regexp_extract(c, '^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})', 1), '%Y-%m-%dT%H:%M:%S')) AS made
  FROM (SELECT *, trim(regexp_replace(trim(split_part(line, ',', 1)), '^"|"$', '', 'g')) AS c FROM lines WHERE kind = 'person' AND line_no > 1 AND trim(line) <> '')
),
counted AS (
  SELECT file_name, line_no, (made::DATE - min(made::DATE) OVER (PARTITION BY file_name) + 1)::INTEGER AS day,
    CASE WHEN made IS NOT NULL THEN row_number() OVER (PARTITION BY file_name, made::DATE ORDER BY made, line_no) END::INTEGER AS beep
  FROM created
),
blanks AS (SELECT dataset_id, file_name, line_no, regexp_split_to_array(trim(line), '\s+') AS fs FROM lines WHERE kind = 'dat' AND trim(line) <> ''),
fields AS (
  SELECT h.dataset_id, h.file_name, h.line_no, h.position,
    CASE h.kind WHEN 'person' THEN replace(regexp_extract(h.file_name, '/persons/([^/]+)\.csv$', 1), '_at_', '@') ELSE fs[id_at] END AS participant,
    CASE h.kind WHEN 'person' THEN c.day ELSE TRY_CAST(trim(fs[day_at]) AS INTEGER) END AS day,
    CASE h.kind WHEN 'person' THEN c.beep ELSE TRY_CAST(trim(fs[beep_at]) AS INTEGER) END AS beep,
    clean, CASE h.kind WHEN 'person' THEN regexp_replace(trim(fs[position]), '^"|"$', '', 'g') ELSE fs[position] END AS raw
  FROM headed h LEFT JOIN counted c USING (file_name, line_no)
  UNION ALL
  SELECT dataset_id, file_name, line_no, i, fs[1], TRY_CAST(split_part(fs[2], '.', 1) AS INTEGER), TRY_CAST(split_part(fs[2], '.', 2) AS INTEGER), 'v' || (i - 2), fs[i]
  FROM (SELECT *, unnest(range(3, len(fs) + 1)) AS i FROM blanks WHERE len(string_split(fs[2], '.')) = 2)
),
valued AS (
  SELECT *, CASE WHEN trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL
    WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END AS v
  FROM fields WHERE dataset_id NOT IN (SELECT dataset_id FROM failed)
)
SELECT dataset_id, file_name, line_no, position::INTEGER AS position, lower(trim(participant)) AS participant, day, beep, coalesce(name, clean) AS item,
  CASE WHEN rev AND cats = '7' THEN 8 - v WHEN rev AND cats = '5' THEN 6 - v WHEN rev AND cats = '101' THEN 100 - v ELSE v END AS value
FROM valued LEFT JOIN items USING (dataset_id, clean)
