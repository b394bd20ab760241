-- clean_item_names: independent DuckDB statement of the same result.
WITH heads AS (
  SELECT file_name, string_split(line, ';') AS cells FROM export_lines
  WHERE suffix(file_name, '.csv') AND NOT contains(file_name, '/persons/') AND line_no = 1
  UNION ALL
  SELECT file_name, string_split(line, ',') FROM export_lines
  WHERE contains(file_name, '/persons/') AND suffix(file_name, '.csv') AND line_no = 1
  UNION ALL
  SELECT file_name, string_split(arg_max(line, line_no), ',') FROM export_lines WHERE suffix(file_name, '.txt') GROUP BY file_name
),
cells AS (
  SELECT file_name, i::INTEGER AS position, replace(trim(cells[i]), '"', '') AS original
  FROM (SELECT *, unnest(range(1, len(cells) + 1)) AS i FROM heads)
),
named AS (SELECT *, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(original), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '^[0-9]') THEN 'x' || regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(original), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') ELSE regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(original), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END) AS c FROM cells)
SELECT file_name, position, original,
  CASE WHEN n = 1 THEN c ELSE c || '_' || n END AS clean
FROM (SELECT *, row_number() OVER (PARTITION BY file_name, c ORDER BY position) AS n FROM named)
