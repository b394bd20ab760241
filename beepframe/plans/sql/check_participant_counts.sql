-- check_participant_counts: independent DuckDB statement of the same result.
SELECT s.dataset_id, CAST(trim(s.n_participants) AS BIGINT) AS declared,
  coalesce(o.observed, 0) AS observed, CAST(trim(s.n_participants) AS BIGINT) = coalesce(o.observed, 0) AS matches
FROM studies s LEFT JOIN (SELECT dataset_id, count(DISTINCT lower(trim(participant))) AS observed FROM answers GROUP BY ALL) o USING (dataset_id)
WHERE regexp_full_match(trim(s.n_participants), '[0-9]+')
