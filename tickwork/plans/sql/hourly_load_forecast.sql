grid AS (
  SELECT CAST(d AS DATE) AS day, h AS hour
  FROM range(DATE '2025-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d), range(0, 24) hh(h)
)
SELECT g.day, CAST(g.hour AS INTEGER) AS hour, count(o.jkey) AS n_runs, count(DISTINCT o.jkey) AS n_rules,
  count(DISTINCT o.class) AS n_classes
FROM grid g LEFT JOIN occ o ON o.day = g.day AND hour(o.run_ts) = g.hour
GROUP BY g.day, g.hour
