-- column_presence: independent DuckDB statement of the same result.
SELECT lower(trim(item)) AS item, count(DISTINCT dataset_id) AS n_datasets, list_sort(list(DISTINCT dataset_id)) AS datasets
FROM answers GROUP BY ALL
