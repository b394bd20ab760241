-- late_loads_report: independent DuckDB statement of the same result.
WITH a AS (SELECT * REPLACE (lower(trim(participant)) AS participant, lower(trim(item)) AS item) FROM answers QUALIFY row_number() OVER (PARTITION BY answer_id) = 1)
SELECT dataset_id, count(*) AS n_rows, count(*) FILTER (WHERE d > 24) AS n_late, max(d) AS max_delay_hours,
  count(*) FILTER (WHERE d > 24) / count(*) AS share_late
FROM (SELECT dataset_id, (epoch_us(loaded_at) - epoch_us(coalesce(answered_at, sent_at))) / 3.6e9 AS d FROM a) GROUP BY ALL
