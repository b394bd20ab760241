-- check_structure: independent DuckDB statement of the same result.
WITH names AS (SELECT DISTINCT dataset_id, name FROM coding_sheet),
flags AS (SELECT dataset_id, name, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '^[0-9]') THEN 'x' || regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') ELSE regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END) <> name AS unclean FROM names)
SELECT dataset_id,
  list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k)) AS missing,
  coalesce(list_sort(list(name) FILTER (WHERE unclean)), []) AS unclean,
  len(list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k))) = 0
    AND count(*) FILTER (WHERE unclean) = 0 AS ok
FROM flags GROUP BY dataset_id
