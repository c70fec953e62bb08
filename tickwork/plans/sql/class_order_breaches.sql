ranked AS (
  SELECT a.jkey, a.run_ts, a.started_at, a.ended_at, r.class, r.hierarchy
  FROM att a JOIN job_rules r ON r.jid = a.jkey
  WHERE r.class IS NOT NULL AND r.hierarchy IS NOT NULL
)
SELECT e.class, e.run_ts, e.jkey AS earlier_jkey, l.jkey AS later_jkey, l.started_at AS later_started_at
FROM ranked e JOIN ranked l ON e.class = l.class AND e.run_ts = l.run_ts AND e.hierarchy < l.hierarchy
WHERE e.ended_at IS NULL OR l.started_at < e.ended_at
