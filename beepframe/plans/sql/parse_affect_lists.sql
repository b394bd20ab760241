-- parse_affect_lists: independent DuckDB statement of the same result.
SELECT dataset_id,
  coalesce(regexp_extract_all(positive_affect, '["“”]([^"“”]*)["“”]', 1), []) AS positive,
  coalesce(regexp_extract_all(negative_affect, '["“”]([^"“”]*)["“”]', 1), []) AS negative
FROM studies
