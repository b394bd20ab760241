-- check_scales: independent DuckDB statement of the same result.
WITH a0 AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
, scales AS (
  SELECT dataset_id, lower(trim(name)) AS item, arg_min(TRY_CAST(trim(answer_categories) AS DOUBLE), pos) AS n_cats_meta
  FROM coding_sheet WHERE variable_type = 'rating_scale' AND regexp_full_match(trim(answer_categories), '-?[0-9]+(\.[0-9]+)?')
  GROUP BY ALL
), v AS (
  SELECT a0.dataset_id, a0.item, CASE WHEN raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value
  FROM a0 JOIN scales USING (dataset_id, item)
), agg AS (
  SELECT dataset_id, item, count(DISTINCT value) AS n_distinct, bool_and(value = floor(value)) AS whole, min(value) AS mn, max(value) AS mx
  FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, item, n_cats_meta, n_distinct, CASE WHEN whole THEN mn END AS range_min, CASE WHEN whole THEN mx END AS range_max,
  CASE WHEN n_distinct > n_cats_meta THEN 'n_distinct_mismatch'
       WHEN whole AND mx - mn + 1 > n_cats_meta THEN 'range_mismatch' ELSE 'ok' END AS status
FROM agg JOIN scales USING (dataset_id, item)
