ok AS (
  SELECT jkey, run_ts, epoch_us(ended_at) - epoch_us(started_at) AS us, count(*) OVER (PARTITION BY jkey) AS n
  FROM att WHERE ended_at IS NOT NULL AND error_message IS NULL
),
ranked AS (
  SELECT *, 2 * rank() OVER (PARTITION BY jkey ORDER BY us) + count(*) OVER (PARTITION BY jkey, us) - 1 AS r2 FROM ok WHERE n > 1
),
splits AS (
  SELECT *, row_number() OVER w AS t, abs(row_number() OVER w * (n + 1) - sum(r2) OVER w) AS u, lead(run_ts) OVER w AS next_ts
  FROM ranked WINDOW w AS (PARTITION BY jkey ORDER BY run_ts)
),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY jkey ORDER BY u DESC, t) AS k FROM splits WHERE next_ts IS NOT NULL) WHERE k = 1
)
SELECT b.jkey, b.n AS n_runs, b.next_ts AS changed_at, median(o.us) FILTER (o.run_ts < b.next_ts) / 1e6 AS before_s,
  median(o.us) FILTER (o.run_ts >= b.next_ts) / 1e6 AS after_s,
  least(1.0, 2 * exp(-6 * CAST(b.u AS DOUBLE) * b.u / (CAST(b.n AS DOUBLE) * b.n * b.n + CAST(b.n AS DOUBLE) * b.n))) AS p_value
FROM best b JOIN ok o ON o.jkey = b.jkey GROUP BY b.jkey, b.n, b.next_ts, b.u
