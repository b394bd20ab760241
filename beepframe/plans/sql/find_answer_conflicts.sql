-- find_answer_conflicts: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, participant, session, item, n_rows, n_values,
  CASE WHEN has_null THEN list_append(texts, NULL) ELSE texts END AS values
FROM (
  SELECT dataset_id, participant, session, item, count(*) AS n_rows,
    count(DISTINCT raw) + max(CASE WHEN raw IS NULL THEN 1 ELSE 0 END) AS n_values,
    list_sort(list(DISTINCT raw) FILTER (WHERE raw IS NOT NULL)) AS texts, bool_or(raw IS NULL) AS has_null
  FROM a GROUP BY ALL)
WHERE n_rows > 1 AND n_values > 1
