pieces AS (
  SELECT CAST(d AS DATE) AS day,
    greatest(a.started_at, CAST(d AS TIMESTAMP)) AS s,
    least(a.ended_at, CAST(d AS TIMESTAMP) + INTERVAL 1 DAY) AS e
  FROM att a, range(CAST(CAST(a.started_at AS DATE) AS TIMESTAMP), a.ended_at, INTERVAL 1 DAY) r(d)
  WHERE a.ended_at IS NOT NULL AND a.ended_at > a.started_at
),
instants AS (SELECT DISTINCT day, s AS t FROM pieces),
levels AS (
  SELECT i.day, i.t, (SELECT count(*) FROM pieces p WHERE p.day = i.day AND p.s <= i.t AND i.t < p.e) AS level
  FROM instants i
)
SELECT day, max(level) AS peak, min(t) FILTER (WHERE level = mx) AS peak_at FROM (
  SELECT *, max(level) OVER (PARTITION BY day) AS mx FROM levels
) GROUP BY day
