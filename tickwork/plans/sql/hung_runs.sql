len AS (
  SELECT jkey, run_ts, started_at, coalesce(ended_at <= TIMESTAMP '2025-02-14 10:00:00', false) AS ended,
    greatest(0, epoch_us(CASE WHEN ended_at <= TIMESTAMP '2025-02-14 10:00:00' THEN ended_at ELSE TIMESTAMP '2025-02-14 10:00:00' END) - epoch_us(started_at)) AS us
  FROM att WHERE started_at <= TIMESTAMP '2025-02-14 10:00:00'
),
steps AS (
  SELECT jkey, us, count(*) FILTER (ended) AS d, sum(count(*)) OVER (PARTITION BY jkey ORDER BY us DESC) AS n FROM len GROUP BY jkey, us
)
SELECT o.jkey, o.run_ts, o.started_at, o.us / 1e6 AS elapsed_s,
  (SELECT count(*) FROM len l WHERE l.jkey = o.jkey AND l.ended) AS n_ended,
  coalesce((SELECT product(1 - s.d / s.n) FROM steps s WHERE s.jkey = o.jkey AND s.us <= o.us AND s.d > 0), 1) AS p_longer
FROM len o WHERE NOT o.ended
