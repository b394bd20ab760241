-- reverse_score_items: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
, items AS (
  SELECT dataset_id, lower(trim(name)) AS item,
    arg_min(CASE trim(answer_categories) WHEN '101' THEN 0.0 ELSE 1.0 END, pos) AS lo,
    arg_min(CASE trim(answer_categories) WHEN '7' THEN 7.0 WHEN '5' THEN 5.0 ELSE 100.0 END, pos) AS hi
  FROM coding_sheet WHERE lower(trim(transformation)) = 'reverse coded' AND trim(answer_categories) IN ('7', '5', '101')
  GROUP BY ALL
)
SELECT answer_id, dataset_id, item, value, lo + hi - value AS reversed FROM (
  SELECT a.answer_id, a.dataset_id, a.item, i.lo, i.hi,
    CASE WHEN raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value
  FROM a JOIN items i USING (dataset_id, item))
