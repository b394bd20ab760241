-- attach_static_to_panel: independent DuckDB statement of the same result.
WITH s AS (SELECT dataset_id, lower(trim(participant)) AS participant, session, min(sent_at) AS sent_at FROM answers GROUP BY ALL),
st AS (
  SELECT DISTINCT dataset_id, lower(trim(participant)) AS participant,
    CASE WHEN regexp_full_match(trim(age), '[0-9]+') THEN TRY_CAST(trim(age) AS INTEGER) END AS age,
    CASE WHEN trim(gender) IN ('', 'NA') THEN NULL ELSE trim(gender) END AS gender, trait
  FROM participant_attributes
)
SELECT s.dataset_id, s.participant, s.session, s.sent_at, st.age, st.gender, st.trait FROM s LEFT JOIN st USING (dataset_id, participant)
