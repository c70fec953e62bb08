SELECT o.jkey, o.run_ts, count(*) AS n_ticks, min(t.tick) AS first_tick, max(t.tick) AS last_tick
FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
GROUP BY o.jkey, o.run_ts HAVING count(*) >= 2
