SELECT o.jkey, o.run_ts,
  (SELECT max(t.tick) FROM ticks t WHERE t.tick < o.run_ts) AS gap_before,
  (SELECT min(t.tick) FROM ticks t WHERE t.tick > o.run_ts + INTERVAL 15 MINUTE) AS gap_after
FROM occ o
WHERE o.run_ts BETWEEN (SELECT min(tick) FROM ticks) - INTERVAL 15 MINUTE AND (SELECT max(tick) FROM ticks)
  AND NOT EXISTS (SELECT 1 FROM ticks t WHERE o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick)
