-- pivot_answers_wide: independent DuckDB statement of the same result.
WITH v AS (
  SELECT dataset_id, lower(trim(participant)) AS participant, session, lower(trim(item)) AS item, sent_at,
    CASE WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') AND trim(raw) NOT IN ('-99', '-999', '9998', '9999') THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value
  FROM (SELECT DISTINCT * FROM answers)
), per AS (
  SELECT dataset_id, participant, session, item, min(sent_at) AS sent_at,
    CASE WHEN count(*) FILTER (WHERE value IS NULL) = 0 THEN max(value) END AS v
  FROM v GROUP BY ALL
)
SELECT dataset_id, participant, session, min(sent_at) AS sent_at, map_from_entries(list(struct_pack(key := item, value := v))) AS values
FROM per GROUP BY ALL
