-- find_similar_items: independent DuckDB statement of the same result.
WITH d AS (SELECT file_name, raw::JSON AS j FROM metadata_docs WHERE json_valid(raw)),
f AS (
  SELECT file_name, i AS pos, coalesce(j ->> '$.dataset_id', substr(file_name, 1, 4)) AS dataset_id,
    j ->> ('$.features[' || i || '].name') AS variable_name,
    j ->> ('$.features[' || i || '].description') AS description,
    concat_ws('. ',
      nullif(regexp_replace(j ->> ('$.features[' || i || '].description'), '^\s+|\s+$', '', 'g'), ''),
      nullif(regexp_replace(j ->> ('$.features[' || i || '].details'), '^\s+|\s+$', '', 'g'), '')) AS text
  FROM (SELECT file_name, j, unnest(range(json_array_length(j, '$.features')::BIGINT)) AS i FROM d WHERE json_type(j, '$.features') = 'ARRAY')
  WHERE j ->> ('$.features[' || i || '].variable_type') = 'rating_scale'
),
items AS (
  SELECT key, arg_min(dataset_id, (file_name, pos)) AS dataset_id, arg_min(variable_name, (file_name, pos)) AS variable_name,
    arg_min(description, (file_name, pos)) AS description, arg_min(text, (file_name, pos)) AS text
  FROM (SELECT *, 'encoder-v1::' || dataset_id || '_' || variable_name AS key FROM f WHERE text <> '' AND variable_name IS NOT NULL)
  GROUP BY key
),
hashed AS (SELECT *, substr(sha256(text), 1, 16) AS text_hash FROM items)
, v AS (SELECT h.dataset_id, h.variable_name, c.embedding::DOUBLE[] AS e FROM hashed h JOIN embedding_cache c USING (key, text_hash))
SELECT dataset_id, variable_name, rank::INTEGER AS rank, neighbor_dataset_id, neighbor_variable_name, round_even(score, 4) AS similarity FROM (
  SELECT a.dataset_id, a.variable_name, b.dataset_id AS neighbor_dataset_id, b.variable_name AS neighbor_variable_name,
    list_dot_product(a.e, b.e) AS score,
    row_number() OVER (PARTITION BY a.dataset_id, a.variable_name ORDER BY list_dot_product(a.e, b.e) DESC, b.dataset_id, b.variable_name) AS rank
  FROM v a JOIN v b ON a.dataset_id <> b.dataset_id
  WHERE list_dot_product(a.e, b.e) > -1)
WHERE rank <= 10
