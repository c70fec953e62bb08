done_keys AS (
  SELECT jkey, run_ts FROM outc WHERE ended_at <= TIMESTAMP '2025-02-14 10:00:00'
  UNION SELECT jkey, run_ts FROM outcome_log WHERE run_ts IS NOT NULL AND ended_at <= TIMESTAMP '2025-02-14 10:00:00'
)
SELECT o.jkey, o.run_ts, o.st_time, o.title, o.sp_name,
  EXISTS (SELECT 1 FROM att a WHERE a.jkey = o.jkey AND a.run_ts = o.run_ts AND a.started_at <= TIMESTAMP '2025-02-14 10:00:00') AS running
FROM occ o
WHERE o.day = DATE '2025-02-14' AND NOT EXISTS (SELECT 1 FROM done_keys d WHERE d.jkey = o.jkey AND d.run_ts = o.run_ts)
