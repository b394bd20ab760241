-- ingest_answers: independent DuckDB statement of the same result.
SELECT DISTINCT * FROM answers WHERE dataset_id IN (SELECT dataset_id FROM studies)
