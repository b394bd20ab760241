-- corpus_totals: independent DuckDB statement of the same result.
WITH d AS (SELECT file_name, raw::JSON AS j FROM metadata_docs WHERE json_valid(raw) AND contains(file_name, '_')),
sub AS (
  SELECT DISTINCT split_part(file_name, '_', 1) AS dataset_id, lower(trim(j ->> ('$.features[' || i || '].name'))) AS item
  FROM (SELECT file_name, j, unnest(range(json_array_length(j, '$.features')::BIGINT)) AS i FROM d
        WHERE json_type(j, '$.features') = 'ARRAY' AND trim(coalesce(j ->> '$.zenodo_doi', '')) <> '')
  WHERE j ->> ('$.features[' || i || '].variable_type') IN ('rating_scale', 'numeric', 'numerical', 'binary', 'categorical', 'freetext')
), a AS (SELECT dataset_id, lower(trim(participant)) AS participant, session, lower(trim(item)) AS item, raw FROM answers),
sr AS (SELECT a.* FROM a JOIN sub USING (dataset_id, item)),
counted AS (SELECT DISTINCT dataset_id FROM sr)
SELECT (SELECT count(*) FROM counted) AS n_datasets,
  (SELECT count(*) FROM (SELECT DISTINCT dataset_id, participant FROM a WHERE dataset_id IN (SELECT dataset_id FROM counted))) AS n_participants,
  (SELECT count(*) FROM (SELECT DISTINCT dataset_id, participant, session FROM sr WHERE raw IS NOT NULL AND raw NOT IN ('NA', 'NaN', ''))) AS n_timepoints,
  DATE '2026-07-22' AS generated
