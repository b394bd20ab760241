-- attach_by_position: independent DuckDB statement of the same result.
WITH v AS (
  SELECT dataset_id, trait, row_number() OVER (PARTITION BY dataset_id ORDER BY recorded_at, wave, participant, trait) AS position
  FROM participant_attributes
), i AS (
  SELECT dataset_id, participant, row_number() OVER (PARTITION BY dataset_id ORDER BY first_seen, participant) AS position
  FROM (SELECT dataset_id, lower(trim(participant)) AS participant, min(sent_at) AS first_seen FROM answers GROUP BY ALL)
)
SELECT coalesce(i.dataset_id, v.dataset_id) AS dataset_id, coalesce(i.position, v.position) AS position, i.participant, v.trait
FROM i FULL JOIN v ON i.dataset_id = v.dataset_id AND i.position = v.position
