-- count_modes: independent DuckDB statement of the same result.
WITH a AS (SELECT * FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1),
rating AS (
  SELECT DISTINCT dataset_id, lower(trim(name)) AS item FROM coding_sheet WHERE variable_type = 'rating_scale'
),
obs AS (
  SELECT a.answer_id, a.dataset_id, lower(trim(a.participant)) AS participant, lower(trim(a.item)) AS item,
    CASE WHEN a.raw IS NULL OR trim(a.raw) IN ('', 'NA', 'NaN', 'NULL', 'n/a', '.', '-99', '-999', '9998', '9999') THEN NULL
         WHEN regexp_full_match(trim(a.raw), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(a.raw) AS DOUBLE)
    END AS value
  FROM a JOIN rating r ON a.dataset_id = r.dataset_id AND lower(trim(a.item)) = r.item
),
people AS (SELECT DISTINCT dataset_id, lower(trim(participant)) AS participant FROM answers),
person AS (
  SELECT dataset_id, item, participant, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
    CASE WHEN count(value) > 2 THEN
      (avg(power(value, 3)) - 3 * avg(value) * avg(power(value, 2)) + 2 * power(avg(value), 3))
      / power(var_pop(value), 1.5) * sqrt(count(value) * (count(value) - 1.0)) / (count(value) - 2.0) END AS skewness,
    var_samp(value) AS var, min(value) AS lo, max(value) AS hi
  FROM obs GROUP BY ALL
),
grid AS (
  SELECT p.dataset_id, i.item, p.participant
  FROM people p JOIN (SELECT DISTINCT dataset_id, item FROM obs) i USING (dataset_id)
),
elig AS (
  SELECT g.dataset_id, g.item, g.participant, coalesce(ps.n, 0) AS n,
    CASE WHEN coalesce(ps.n, 0) < 5 THEN 'too_few_obs' WHEN ps.lo = ps.hi THEN 'insufficient_variance' ELSE 'included' END AS status
  FROM grid g LEFT JOIN person ps USING (dataset_id, item, participant)
),
incl AS (
  SELECT dataset_id, item,
    count(*) FILTER (WHERE status = 'included') AS n_included,
    count(*) FILTER (WHERE status <> 'included') AS n_excluded,
    count(*) FILTER (WHERE status = 'too_few_obs') AS n_too_few,
    count(*) FILTER (WHERE status = 'insufficient_variance') AS n_insufficient
  FROM elig GROUP BY ALL HAVING count(*) FILTER (WHERE status = 'included') >= 3
),
inc AS (
  SELECT ps.* FROM person ps JOIN elig e USING (dataset_id, item, participant)
  JOIN incl USING (dataset_id, item) WHERE e.status = 'included'
),
rng AS (SELECT dataset_id, item, min(lo) AS scale_min, max(hi) AS scale_max FROM inc GROUP BY ALL),
props AS (
  SELECT o.dataset_id, o.item, o.participant,
    avg(CASE WHEN o.value = r.scale_min THEN 1.0 ELSE 0.0 END) AS prop_floor,
    avg(CASE WHEN o.value = r.scale_max THEN 1.0 ELSE 0.0 END) AS prop_ceil
  FROM obs o JOIN inc USING (dataset_id, item, participant) JOIN rng r USING (dataset_id, item)
  WHERE o.value IS NOT NULL GROUP BY ALL
),
freq AS (
  SELECT dataset_id, item, participant, value, count(*) AS c FROM obs
  JOIN inc USING (dataset_id, item, participant) WHERE value IS NOT NULL GROUP BY ALL
),
peaks AS (
  SELECT dataset_id, item, participant, greatest(1, count(*) FILTER (WHERE c > prev AND c > nxt))::INTEGER AS modes
  FROM (SELECT *, coalesce(lag(c) OVER w, -1) AS prev, coalesce(lead(c) OVER w, -1) AS nxt FROM freq
        WINDOW w AS (PARTITION BY dataset_id, item, participant ORDER BY value))
  GROUP BY ALL
),
stats_long AS (
  SELECT dataset_id, item, participant, statistic, v FROM (
    SELECT i.dataset_id, i.item, i.participant, i.mean, i.sd, i.skewness, p.prop_floor, p.prop_ceil
    FROM inc i JOIN props p USING (dataset_id, item, participant)
  ) UNPIVOT (v FOR statistic IN (mean, sd, skewness, prop_floor, prop_ceil))
  WHERE v IS NOT NULL AND isfinite(v)
),
summary AS (
  SELECT dataset_id, item, statistic, count(*) AS n_values,
    CASE WHEN count(*) >= 2 THEN quantile_cont(v, 0.5) END AS median,
    CASE WHEN count(*) >= 2 THEN quantile_cont(v, 0.75) - quantile_cont(v, 0.25) END AS iqr
  FROM stats_long GROUP BY ALL
),
icc AS (
  SELECT dataset_id, item,
    CASE WHEN den <> 0 THEN greatest(0, (msb - msw) / den) END AS icc,
    CASE WHEN den <> 0 THEN false END AS icc_singular
  FROM (
    SELECT dataset_id, item, msb, msw, msb + (n0 - 1) * msw AS den FROM (
      SELECT i.dataset_id, i.item,
        sum(i.n * power(i.mean - g.gm, 2)) / (count(*) - 1) AS msb,
        sum((i.n - 1) * i.var) / (sum(i.n) - count(*)) AS msw,
        (sum(i.n) - sum(i.n * i.n) / sum(i.n)) / (count(*) - 1) AS n0
      FROM inc i JOIN (SELECT dataset_id, item, sum(n * mean) / sum(n) AS gm FROM inc GROUP BY ALL) g USING (dataset_id, item)
      GROUP BY ALL))
)
SELECT dataset_id, item, participant, modes FROM peaks
