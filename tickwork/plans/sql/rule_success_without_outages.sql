sent AS (
  SELECT d.*, o.stat,
    count(o.stat) OVER (PARTITION BY worker_id ORDER BY dispatched_at, dispatch_id) AS n_served
  FROM dispatches d LEFT JOIN outc o ON o.jkey = d.jkey AND o.run_ts = d.run_ts
),
marked AS (
  SELECT jkey, run_ts, stat,
    stat IS NULL AND worker_id IS NOT NULL AND count(*) OVER (PARTITION BY worker_id, n_served, stat IS NULL) >= 5 AS down
  FROM sent
),
slots AS (SELECT jkey, run_ts, any_value(stat) AS stat, bool_or(down) AS down FROM marked GROUP BY jkey, run_ts),
sums AS (
  SELECT jkey, count(*) AS n_slots, count(*) FILTER (WHERE stat = 'success') AS n_success,
    count(*) FILTER (WHERE stat = 'failure') AS n_failure, count(*) FILTER (WHERE stat IS NULL AND down) AS n_lost_outage,
    count(*) FILTER (WHERE stat IS NULL AND NOT down) AS n_lost_other
  FROM slots GROUP BY jkey
)
SELECT *, n_success / n_slots AS success_rate, n_success / nullif(n_slots - n_lost_outage, 0) AS success_rate_up FROM sums
