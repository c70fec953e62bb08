missed AS (
  SELECT o.jkey, o.run_ts, o.class, o.hierarchy FROM occ o
  WHERE o.run_ts < TIMESTAMP '2025-02-14 09:45:00'
    AND NOT EXISTS (SELECT 1 FROM att a WHERE a.jkey = o.jkey AND a.run_ts = o.run_ts AND a.started_at <= TIMESTAMP '2025-02-14 10:00:00')
    AND NOT EXISTS (SELECT 1 FROM outcome_log l WHERE l.jkey = o.jkey AND l.run_ts = o.run_ts)
),
taken AS (
  SELECT jkey, run_ts, min(coalesce(started_at, ended_at)) AS taken FROM (
    SELECT jkey, run_ts, started_at, ended_at FROM att
    UNION ALL SELECT jkey, run_ts, started_at, ended_at FROM outcome_log
  ) GROUP BY jkey, run_ts
),
due AS (
  SELECT t.tick, o.jkey, o.run_ts, k.taken IS NULL OR k.taken > t.tick AS waiting
  FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
  LEFT JOIN taken k ON k.jkey = o.jkey AND k.run_ts = o.run_ts
),
waiting_per_tick AS (SELECT tick, count(*) FILTER (WHERE waiting) AS n_waiting FROM due GROUP BY tick),
seen AS (SELECT jkey, run_ts, count(*) AS n_ticks, max(tick) AS last_tick FROM due GROUP BY jkey, run_ts),
polls AS (SELECT DISTINCT m.class, s.last_tick AS t FROM missed m JOIN seen s USING (jkey, run_ts)),
blocking AS (
  SELECT r.class, p.t, min(r.hierarchy) AS blocking_hierarchy
  FROM att a JOIN rules_d r ON r.jid = a.jkey JOIN polls p ON p.class = r.class
  WHERE r.hierarchy IS NOT NULL
    AND a.started_at <= p.t AND coalesce(a.ended_at, a.started_at + INTERVAL 24 HOUR) > p.t
  GROUP BY r.class, p.t
)
SELECT m.jkey, m.run_ts, m.class, m.hierarchy, coalesce(s.n_ticks, 0) AS n_ticks, s.last_tick,
  w.n_waiting AS waiting_at_last_tick, b.blocking_hierarchy,
  CASE WHEN s.n_ticks IS NULL THEN 'no_poll'
       WHEN m.hierarchy > b.blocking_hierarchy THEN 'class_blocked'
       WHEN w.n_waiting > 1 THEN 'crowded'
       ELSE 'unexplained' END AS cause
FROM missed m
LEFT JOIN seen s ON s.jkey = m.jkey AND s.run_ts = m.run_ts
LEFT JOIN blocking b ON b.class = m.class AND b.t = s.last_tick
LEFT JOIN waiting_per_tick w ON w.tick = s.last_tick
