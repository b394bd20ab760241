-- check_item_coverage: independent DuckDB statement of the same result.
WITH items AS (SELECT DISTINCT dataset_id, lower(trim(item)) AS name FROM answers),
sheet AS (SELECT DISTINCT dataset_id, lower(trim(name)) AS name FROM coding_sheet WHERE dataset_id IN (SELECT dataset_id FROM items))
SELECT dataset_id, 'not_annotated' AS finding, name FROM items
WHERE name NOT IN ('id', 'day', 'beep', 'counter') AND (dataset_id, name) NOT IN (SELECT (dataset_id, name) FROM sheet)
UNION ALL
SELECT dataset_id, 'not_in_data' AS finding, name FROM sheet WHERE (dataset_id, name) NOT IN (SELECT (dataset_id, name) FROM items)
