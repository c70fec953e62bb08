SELECT proc_name, run_id, min(ts) FILTER (WHERE kind = 'run_start') AS started_at, max(ts) AS last_event_at,
  count(*) FILTER (WHERE kind = 'error') AS n_errors
FROM ev WHERE ts <= TIMESTAMP '2025-03-31 00:00:00'
GROUP BY proc_name, run_id
HAVING min(ts) FILTER (WHERE kind = 'run_start') IS NOT NULL AND count(*) FILTER (WHERE kind = 'run_end') = 0
