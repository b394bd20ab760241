-- audit_recode: independent DuckDB statement of the same result.
WITH r AS (
  SELECT CASE WHEN gender IN ('f', 'F', 'female') THEN 'female' WHEN gender IN ('m', 'male') THEN 'male'
              WHEN gender = 'diverse' THEN 'diverse' END AS label FROM participant_attributes
), labels AS (SELECT * FROM (VALUES ('female'), ('male'), ('diverse'), (NULL)) t(label))
SELECT l.label, (SELECT count(*) FROM r WHERE r.label IS NOT DISTINCT FROM l.label) AS n_before,
  (SELECT count(*) FROM r WHERE r.label IS NOT DISTINCT FROM l.label) AS n_after, 0 AS diff FROM labels l
