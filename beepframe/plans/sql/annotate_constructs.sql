-- annotate_constructs: independent DuckDB statement of the same result.
WITH d AS (SELECT file_name, raw::JSON AS j FROM metadata_docs WHERE json_valid(raw)),
pairs AS (
  SELECT file_name, (i + 1)::INTEGER AS pos, dataset_id,
    j ->> ('$.features[' || i || '].name') AS variable_name,
    nullif(j ->> ('$.features[' || i || '].construct'), '') AS construct
  FROM (
    SELECT file_name, j, coalesce(j ->> '$.dataset_id', substr(file_name, 1, 4)) AS dataset_id,
      unnest(range(json_array_length(j, '$.features')::BIGINT)) AS i
    FROM d WHERE json_type(j, '$.features') = 'ARRAY')
),
trusted AS (SELECT DISTINCT dataset_id FROM studies WHERE new_coding_scheme IS NOT NULL),
annotated AS (SELECT DISTINCT variable_name, construct FROM pairs WHERE dataset_id IN (SELECT dataset_id FROM trusted) AND construct IS NOT NULL)
, props AS (
  SELECT p.dataset_id, p.variable_name, a.construct AS construct_recode FROM pairs p JOIN annotated a USING (variable_name)
  WHERE p.dataset_id NOT IN (SELECT dataset_id FROM trusted)
), hits AS (
  SELECT pr.dataset_id, (c.construct IS NULL OR c.construct = '') AS blank
  FROM props pr JOIN coding_sheet c ON c.dataset_id = pr.dataset_id AND c.name = pr.variable_name
)
SELECT s.dataset_id, coalesce(u, 0) AS variables_updated, 0 AS variables_overwritten, coalesce(k, 0) AS variables_skipped,
  CASE WHEN coalesce(u, 0) > 0 THEN 'SUCCESS' ELSE 'NO_UPDATES' END AS status
FROM (SELECT DISTINCT dataset_id FROM props) s
LEFT JOIN (SELECT dataset_id, count(*) FILTER (WHERE blank) AS u, count(*) FILTER (WHERE NOT blank) AS k FROM hits GROUP BY ALL) h USING (dataset_id)
