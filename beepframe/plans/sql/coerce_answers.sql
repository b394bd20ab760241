-- coerce_answers: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, item, count(*) AS n_rows,
  count(*) FILTER (WHERE NOT (raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999')) AND regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?')) AS n_numeric,
  count(*) FILTER (WHERE raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999')) AS n_missing,
  count(*) FILTER (WHERE NOT (raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999')) AND NOT regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?')) AS n_failed
FROM a GROUP BY ALL
