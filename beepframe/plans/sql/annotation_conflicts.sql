-- annotation_conflicts: independent DuckDB statement of the same result.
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
SELECT p.dataset_id, p.variable_name, p.construct, c.n_constructs FROM pairs p
JOIN (SELECT variable_name, count(*) AS n_constructs FROM annotated GROUP BY ALL HAVING count(*) > 1) c USING (variable_name)
WHERE p.dataset_id IN (SELECT dataset_id FROM trusted)
