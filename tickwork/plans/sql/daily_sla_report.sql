first_log AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY jkey, run_ts ORDER BY lid) AS rn FROM outcome_log WHERE run_ts IS NOT NULL
  ) WHERE rn = 1
),
st AS (
  SELECT o.jkey, o.run_ts,
    CASE WHEN a.jkey IS NOT NULL THEN CASE WHEN a.ended_at IS NULL THEN 'running' WHEN a.error_message IS NOT NULL THEN 'failure' ELSE 'success' END
         WHEN l.jkey IS NOT NULL THEN lower(regexp_replace(l.stat, '^\s+|\s+$', '', 'g'))
         ELSE 'missed' END AS status,
    CASE WHEN a.jkey IS NOT NULL THEN a.started_at WHEN l.jkey IS NOT NULL THEN l.started_at END AS started_at,
    CASE WHEN a.jkey IS NOT NULL THEN a.ended_at WHEN l.jkey IS NOT NULL THEN l.ended_at END AS ended_at
  FROM occ o
  LEFT JOIN att a ON a.jkey = o.jkey AND a.run_ts = o.run_ts
  LEFT JOIN first_log l ON l.jkey = o.jkey AND l.run_ts = o.run_ts
),
st2 AS (SELECT *, CAST(floor(epoch_us(started_at - run_ts) / 1000000) AS BIGINT) AS start_delay_s FROM st)
SELECT CAST(s.run_ts AS DATE) AS day, count(*) AS n_planned,
  count(*) FILTER (WHERE s.status = 'success') AS n_success,
  count(*) FILTER (WHERE s.status = 'failure') AS n_failure,
  count(*) FILTER (WHERE s.status = 'running') AS n_running,
  count(*) FILTER (WHERE s.status = 'missed') AS n_missed,
  count(*) FILTER (WHERE s.started_at IS NOT NULL AND s.start_delay_s > 900) AS n_late
FROM st2 s GROUP BY 1
