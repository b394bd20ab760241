-- binarize_answers: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT answer_id, dataset_id, item,
  CASE WHEN raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL WHEN lower(trim(raw)) IN ('yes', '1') THEN 1 ELSE 0 END::INTEGER AS code
FROM a WHERE (dataset_id, item) IN (SELECT (dataset_id, lower(trim(name))) FROM coding_sheet WHERE variable_type = 'binary')
