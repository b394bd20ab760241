-- panel_write_gate: independent DuckDB statement of the same result.
WITH panel_rows AS (
  WITH s AS (
    SELECT dataset_id, lower(trim(participant)) AS participant, session,
      min(sent_at) AS sent_at, CASE WHEN count(*) FILTER (WHERE NOT finished) > 0 THEN false WHEN count(finished) = count(*) THEN true END AS finished,
      min(answered_at) AS answered, count(DISTINCT answer_id) AS n_rows
    FROM answers GROUP BY ALL
  ),
  kept AS (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY dataset_id, participant, sent_at) AS size FROM s)
    WHERE size = 1 OR finished
    QUALIFY row_number() OVER (PARTITION BY dataset_id, participant, sent_at ORDER BY answered NULLS LAST, session) = 1
  ),
  sc AS (
    SELECT dataset_id, participant, session, day, beep, ((day - 1) * 4 + beep)::INTEGER AS counter FROM (
      SELECT dataset_id, participant, session,
        (CAST(answered AS DATE) - min(CAST(answered AS DATE)) OVER (PARTITION BY dataset_id, participant) + 1)::INTEGER AS day,
        CASE WHEN m >= 540 AND m < 780 THEN 1 WHEN m >= 780 AND m < 1020 THEN 2
             WHEN m >= 1020 AND m < 1260 THEN 3 WHEN m >= 1260 AND m < 1410 THEN 4 END::INTEGER AS beep
      FROM (SELECT *, hour(sent_at) * 60 + minute(sent_at) AS m FROM s))
  ),
  panel AS (
    SELECT v.dataset_id, v.participant, v.session, v.item, (k2.d - k2.d0 + 1)::INTEGER AS day, k2.beep::INTEGER AS beep, k2.sent_at, v.value
    FROM (
      SELECT dataset_id, lower(trim(participant)) AS participant, session, lower(trim(item)) AS item,
        max(CASE WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') AND trim(raw) NOT IN ('-99', '-999', '9998', '9999')
                 THEN TRY_CAST(trim(raw) AS DOUBLE) END) AS value
      FROM answers GROUP BY ALL) v
    JOIN (
      SELECT *, CAST(sent_at AS DATE) AS d, min(CAST(sent_at AS DATE)) OVER (PARTITION BY dataset_id, participant) AS d0,
        row_number() OVER (PARTITION BY dataset_id, participant, CAST(sent_at AS DATE) ORDER BY sent_at, session) AS beep
      FROM kept) k2 USING (dataset_id, participant, session)
  )
  SELECT * FROM panel
),
structure AS (
  WITH names AS (SELECT DISTINCT dataset_id, name FROM coding_sheet),
  flags AS (SELECT dataset_id, name, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '^[0-9]') THEN 'x' || regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') ELSE regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END) <> name AS unclean FROM names)
  SELECT dataset_id,
    list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k)) AS missing,
    coalesce(list_sort(list(name) FILTER (WHERE unclean)), []) AS unclean,
    len(list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k))) = 0
      AND count(*) FILTER (WHERE unclean) = 0 AS ok
  FROM flags GROUP BY dataset_id
)
SELECT p.dataset_id, coalesce(s.ok, true) AS written, p.n_rows,
  CASE WHEN s.ok = false THEN s.missing ELSE []::VARCHAR[] END AS missing,
  CASE WHEN s.ok = false THEN s.unclean ELSE []::VARCHAR[] END AS unclean
FROM (SELECT dataset_id, count(*) AS n_rows FROM panel_rows GROUP BY ALL) p LEFT JOIN structure s USING (dataset_id)
