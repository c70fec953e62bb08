sent AS (
  SELECT d.*, o.stat,
    count(o.stat) OVER (PARTITION BY worker_id ORDER BY dispatched_at, dispatch_id) AS n_served
  FROM dispatches d LEFT JOIN outc o ON o.jkey = d.jkey AND o.run_ts = d.run_ts
)
SELECT worker_id, arg_min(dispatch_id, (dispatched_at, dispatch_id)) AS first_dispatch_id, min(dispatched_at) AS down_from,
  max(dispatched_at) AS down_to, count(*) AS n_lost, count(DISTINCT jkey) AS n_rules
FROM sent WHERE stat IS NULL AND worker_id IS NOT NULL GROUP BY worker_id, n_served HAVING count(*) >= 5
