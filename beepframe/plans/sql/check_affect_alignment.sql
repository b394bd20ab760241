-- check_affect_alignment: independent DuckDB statement of the same result.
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
, lists AS (
  SELECT dataset_id, coalesce(regexp_extract_all(positive_affect, '["“”]([^"“”]*)["“”]', 1), []) AS pl,
    coalesce(regexp_extract_all(negative_affect, '["“”]([^"“”]*)["“”]', 1), []) AS nl
  FROM studies WHERE example_analysis = 'yes'
), c AS (
  SELECT p.dataset_id, p.variable_name, coalesce(list_contains(pl, p.variable_name), false) AS in_pos,
    coalesce(list_contains(nl, p.variable_name), false) AS in_neg,
    contains(lower(p.construct), 'positive affect') AS has_pos, contains(lower(p.construct), 'negative affect') AS has_neg
  FROM pairs p JOIN lists USING (dataset_id)
  WHERE contains(lower(p.construct), 'positive affect') OR contains(lower(p.construct), 'negative affect')
)
SELECT *, NOT in_pos OR has_pos AS pos_aligned, NOT in_neg OR has_neg AS neg_aligned FROM c WHERE in_pos OR in_neg
