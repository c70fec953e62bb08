SELECT tick, jkey, run_ts, position FROM (
  SELECT t.tick, o.jkey, o.run_ts,
    CAST(row_number() OVER (PARTITION BY t.tick ORDER BY o.run_ts, o.class NULLS FIRST, o.hierarchy NULLS FIRST, o.jkey) AS INTEGER) AS position
  FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
) WHERE position <= 1
