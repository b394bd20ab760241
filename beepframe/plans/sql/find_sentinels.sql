-- find_sentinels: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, item, count(*) AS n, list_sort(list(DISTINCT raw)) AS tokens
FROM a WHERE raw IN ('NA', 'NaN', 'NULL', '', '.', '-99', '-999') GROUP BY ALL
