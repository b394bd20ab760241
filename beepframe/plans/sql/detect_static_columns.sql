-- detect_static_columns: independent DuckDB statement of the same result.
WITH p AS (
  SELECT dataset_id, lower(trim(participant)) AS participant,
    count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) <= 1 AS age,
    count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) <= 1 AS gender,
    count(DISTINCT trait) + max(CASE WHEN trait IS NULL THEN 1 ELSE 0 END) <= 1 AS trait
  FROM participant_attributes GROUP BY ALL
)
SELECT dataset_id, 'age' AS column, bool_and(age) AS is_static FROM p GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'gender', bool_and(gender) FROM p GROUP BY dataset_id
UNION ALL SELECT dataset_id, 'trait', bool_and(trait) FROM p GROUP BY dataset_id
