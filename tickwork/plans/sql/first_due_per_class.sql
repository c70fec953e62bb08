SELECT tick, class, jkey, run_ts, hierarchy, n_waiting FROM (
  SELECT t.tick, o.class, o.jkey, o.run_ts, o.hierarchy,
    row_number() OVER (PARTITION BY t.tick, o.class ORDER BY o.hierarchy NULLS FIRST, o.run_ts, o.jkey) AS rn,
    count(*) OVER (PARTITION BY t.tick, o.class) AS n_waiting
  FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
  WHERE o.class IS NOT NULL
) WHERE rn = 1
