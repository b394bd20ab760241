-- merge_participant_sources: independent DuckDB statement of the same result.
WITH a AS (SELECT dataset_id, lower(trim(participant)) AS participant, count(DISTINCT session) AS n_sessions FROM answers GROUP BY ALL),
b AS (SELECT dataset_id, lower(trim(participant)) AS participant, enrolled_at, cohort FROM enrolments),
c AS (SELECT DISTINCT dataset_id, lower(trim(participant)) AS participant, wave, age, gender, trait FROM participant_attributes),
ab AS (
  SELECT coalesce(a.dataset_id, b.dataset_id) AS dataset_id, coalesce(a.participant, b.participant) AS participant, a.n_sessions, b.enrolled_at, b.cohort
  FROM a FULL JOIN b ON a.dataset_id = b.dataset_id AND a.participant = b.participant
)
SELECT coalesce(ab.dataset_id, c.dataset_id) AS dataset_id, coalesce(ab.participant, c.participant) AS participant,
  ab.n_sessions, ab.enrolled_at, ab.cohort, c.wave, c.age, c.gender, c.trait
FROM ab FULL JOIN c ON ab.dataset_id = c.dataset_id AND ab.participant = c.participant
