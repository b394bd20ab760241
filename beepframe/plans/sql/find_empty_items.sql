-- find_empty_items: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, item, count(*) AS n_rows FROM a GROUP BY ALL
HAVING bool_and(raw IS NULL OR raw IN ('NA', 'NaN', ''))
