-- sample_participants: independent DuckDB statement of the same result.
SELECT dataset_id, participant, rank::INTEGER AS rank FROM (
  SELECT dataset_id, participant, row_number() OVER (PARTITION BY dataset_id ORDER BY md5(participant || '42'), participant) AS rank
  FROM (SELECT DISTINCT dataset_id, lower(trim(participant)) AS participant FROM answers))
WHERE rank <= 10
