ranked AS (
  SELECT a.jkey, a.run_ts, a.started_at, a.ended_at, r.class, r.hierarchy
  FROM att a JOIN job_rules r ON r.jid = a.jkey
  WHERE r.class IS NOT NULL AND r.hierarchy IS NOT NULL
)
SELECT l.jkey, l.run_ts, l.class, l.hierarchy, l.started_at, count(*) AS n_overtaken, max(e.jkey) AS example_jkey
FROM ranked l JOIN ranked e ON e.class = l.class AND e.run_ts = l.run_ts AND e.hierarchy < l.hierarchy
WHERE e.ended_at IS NULL OR l.started_at < e.ended_at
GROUP BY ALL
