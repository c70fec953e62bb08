taken AS (
  SELECT jkey, run_ts, min(coalesce(started_at, ended_at)) AS taken FROM (
    SELECT jkey, run_ts, started_at, ended_at FROM att
    UNION ALL SELECT jkey, run_ts, started_at, ended_at FROM outcome_log
  ) GROUP BY jkey, run_ts
),
due AS (
  SELECT t.tick, o.jkey, o.run_ts, k.taken IS NULL OR k.taken > t.tick AS waiting
  FROM ticks t JOIN occ o ON o.run_ts BETWEEN t.tick - INTERVAL 15 MINUTE AND t.tick
  LEFT JOIN taken k ON k.jkey = o.jkey AND k.run_ts = o.run_ts
),
per_tick AS (
  SELECT tick, count(*) AS n_due, count(*) FILTER (WHERE waiting) AS n_waiting,
    min(run_ts) FILTER (WHERE waiting) AS oldest_run_ts
  FROM due GROUP BY tick
)
SELECT t.tick, coalesce(p.n_due, 0) AS n_due, coalesce(p.n_waiting, 0) AS n_waiting, p.oldest_run_ts,
  CAST(floor(epoch_us(t.tick - p.oldest_run_ts) / 1000000) AS BIGINT) AS max_wait_seconds
FROM ticks t LEFT JOIN per_tick p USING (tick)
