ok AS (
  SELECT jkey, run_ts, ended_at FROM outc WHERE stat = 'success' AND ended_at <= TIMESTAMP '2025-02-14 10:00:00'
  UNION ALL
  SELECT jkey, run_ts, ended_at FROM outcome_log
  WHERE lower(regexp_replace(stat, '^\s+|\s+$', '', 'g')) = 'success' AND ended_at <= TIMESTAMP '2025-02-14 10:00:00'
)
SELECT jkey, run_ts AS last_run_ts, ended_at AS last_ended_at FROM (
  SELECT *, row_number() OVER (PARTITION BY jkey ORDER BY ended_at DESC, run_ts DESC NULLS LAST) AS rn FROM ok
) WHERE rn = 1
