-- validate_panel: independent DuckDB statement of the same result.
SELECT dataset_id, 'find_sentinels' AS "check", item, n, 'warning' AS severity FROM (WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, item, count(*) AS n, list_sort(list(DISTINCT raw)) AS tokens
FROM a WHERE raw IN ('NA', 'NaN', 'NULL', '', '.', '-99', '-999') GROUP BY ALL)
UNION ALL
SELECT dataset_id, 'find_empty_items', item, 1, 'warning' FROM (WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, item, count(*) AS n_rows FROM a GROUP BY ALL
HAVING bool_and(raw IS NULL OR raw IN ('NA', 'NaN', '')))
UNION ALL
SELECT dataset_id, 'count_repeated_answers', NULL, n_surplus, 'warning' FROM (WITH s AS (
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
SELECT dataset_id, sum(c - 1) AS n_surplus, count(*) FILTER (WHERE c > 1) AS n_keys
FROM (SELECT dataset_id, participant, day, beep, count(*) AS c FROM sc WHERE day IS NOT NULL AND beep IS NOT NULL GROUP BY ALL)
GROUP BY ALL HAVING sum(c - 1) > 0)
UNION ALL
SELECT dataset_id, 'check_participant_counts', NULL, observed, 'warning' FROM (SELECT s.dataset_id, CAST(trim(s.n_participants) AS BIGINT) AS declared,
  coalesce(o.observed, 0) AS observed, CAST(trim(s.n_participants) AS BIGINT) = coalesce(o.observed, 0) AS matches
FROM studies s LEFT JOIN (SELECT dataset_id, count(DISTINCT lower(trim(participant))) AS observed FROM answers GROUP BY ALL) o USING (dataset_id)
WHERE regexp_full_match(trim(s.n_participants), '[0-9]+')) WHERE NOT matches
UNION ALL
SELECT dataset_id, 'check_item_coverage', name, 1, 'warning' FROM (WITH items AS (SELECT DISTINCT dataset_id, lower(trim(item)) AS name FROM answers),
sheet AS (SELECT DISTINCT dataset_id, lower(trim(name)) AS name FROM coding_sheet WHERE dataset_id IN (SELECT dataset_id FROM items))
SELECT dataset_id, 'not_annotated' AS finding, name FROM items
WHERE name NOT IN ('id', 'day', 'beep', 'counter') AND (dataset_id, name) NOT IN (SELECT (dataset_id, name) FROM sheet)
UNION ALL
SELECT dataset_id, 'not_in_data' AS finding, name FROM sheet WHERE (dataset_id, name) NOT IN (SELECT (dataset_id, name) FROM items))
UNION ALL
SELECT dataset_id, 'check_scales', item, n_distinct, 'warning' FROM (WITH a0 AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
, scales AS (
  SELECT dataset_id, lower(trim(name)) AS item, arg_min(TRY_CAST(trim(answer_categories) AS DOUBLE), pos) AS n_cats_meta
  FROM coding_sheet WHERE variable_type = 'rating_scale' AND regexp_full_match(trim(answer_categories), '-?[0-9]+(\.[0-9]+)?')
  GROUP BY ALL
), v AS (
  SELECT a0.dataset_id, a0.item, CASE WHEN raw IS NULL OR trim(raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL WHEN regexp_full_match(trim(raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(raw) AS DOUBLE) END AS value
  FROM a0 JOIN scales USING (dataset_id, item)
), agg AS (
  SELECT dataset_id, item, count(DISTINCT value) AS n_distinct, bool_and(value = floor(value)) AS whole, min(value) AS mn, max(value) AS mx
  FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT dataset_id, item, n_cats_meta, n_distinct, CASE WHEN whole THEN mn END AS range_min, CASE WHEN whole THEN mx END AS range_max,
  CASE WHEN n_distinct > n_cats_meta THEN 'n_distinct_mismatch'
       WHEN whole AND mx - mn + 1 > n_cats_meta THEN 'range_mismatch' ELSE 'ok' END AS status
FROM agg JOIN scales USING (dataset_id, item)) WHERE status <> 'ok'
UNION ALL
SELECT dataset_id, 'check_structure', NULL, len(missing) + len(unclean), 'error' FROM (WITH names AS (SELECT DISTINCT dataset_id, name FROM coding_sheet),
flags AS (SELECT dataset_id, name, (CASE WHEN regexp_matches(regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g'), '^[0-9]') THEN 'x' || regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') ELSE regexp_replace(regexp_replace(lower(regexp_replace(regexp_replace(replace(replace(strip_accents(name), '#', '_number_'), '%', '_percent_'), '([a-z0-9])([A-Z])', '\1_\2', 'g'), '([A-Z])([A-Z][a-z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g') END) <> name AS unclean FROM names)
SELECT dataset_id,
  list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k)) AS missing,
  coalesce(list_sort(list(name) FILTER (WHERE unclean)), []) AS unclean,
  len(list_filter(['id', 'day', 'beep'], lambda k: NOT list_contains(list(name), k))) = 0
    AND count(*) FILTER (WHERE unclean) = 0 AS ok
FROM flags GROUP BY dataset_id) WHERE NOT ok
