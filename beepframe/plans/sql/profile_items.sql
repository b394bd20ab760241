-- profile_items: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
, firsts AS (
  SELECT dataset_id, item, list(raw ORDER BY f) AS first_values FROM (
    SELECT dataset_id, item, raw, min(answer_id) AS f FROM a WHERE raw IS NOT NULL GROUP BY dataset_id, item, raw
    QUALIFY row_number() OVER (PARTITION BY dataset_id, item ORDER BY min(answer_id)) <= 6)
  GROUP BY ALL
)
SELECT dataset_id, item, count(*) AS n_rows, count(*) FILTER (WHERE raw IS NULL) AS n_null,
  count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS n_distinct,
  CASE WHEN bool_and(raw IS NULL OR regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?')) THEN 'numeric' ELSE 'text' END AS kind,
  CASE WHEN bool_and(raw IS NULL OR regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?')) THEN min(CASE WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END) END AS min_value,
  CASE WHEN bool_and(raw IS NULL OR regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?')) THEN max(CASE WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END) END AS max_value,
  coalesce(any_value(firsts.first_values), []) AS first_values
FROM a LEFT JOIN firsts USING (dataset_id, item) GROUP BY ALL
