-- build_static_table: independent DuckDB statement of the same result.
SELECT DISTINCT dataset_id, lower(trim(participant)) AS participant,
  CASE WHEN regexp_full_match(trim(age), '[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
  CASE WHEN trim(gender) IN ('', 'NA') THEN NULL ELSE trim(gender) END AS gender, trait
FROM participant_attributes
