SELECT t.tick, count(o.jkey) AS n_due
FROM ticks t LEFT JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
GROUP BY t.tick
