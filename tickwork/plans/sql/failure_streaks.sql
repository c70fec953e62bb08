fin AS (
  SELECT jkey, run_ts, error_message IS NOT NULL AS fail,
    row_number() OVER (PARTITION BY jkey ORDER BY run_ts) - row_number() OVER (PARTITION BY jkey, error_message IS NOT NULL ORDER BY run_ts) AS grp,
    row_number() OVER (PARTITION BY jkey ORDER BY run_ts DESC) AS from_end
  FROM att WHERE ended_at IS NOT NULL
),
streaks AS (
  SELECT jkey, grp, count(*) AS len, min(run_ts) AS s, max(run_ts) AS e, min(from_end) AS min_from_end
  FROM fin WHERE fail GROUP BY jkey, grp
),
best AS (
  SELECT jkey, len, s, e, row_number() OVER (PARTITION BY jkey ORDER BY len DESC, s) AS rn FROM streaks
)
SELECT b.jkey, b.len AS longest, b.s AS streak_start, b.e AS streak_end,
  coalesce((SELECT len FROM streaks x WHERE x.jkey = b.jkey AND x.min_from_end = 1), 0) AS current
FROM best b WHERE rn = 1
