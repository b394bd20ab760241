-- merge_answers_into_panel: independent DuckDB statement of the same result.
SELECT DISTINCT * FROM answers
