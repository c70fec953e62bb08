SELECT t.tick, o.jkey, o.run_ts, o.class, o.hierarchy
FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
