cands AS (
  SELECT r.proc_name, r.run_id, a.jkey, a.run_ts,
    row_number() OVER (PARTITION BY r.proc_name, r.run_id ORDER BY a.started_at DESC, a.jkey, a.run_ts) AS rn
  FROM runs r
  JOIN job_rules j ON lower(regexp_replace(j.sp_name, '^\s+|\s+$', '', 'g')) = r.proc_name
  JOIN att a ON a.jkey = j.jid
  WHERE r.started_at IS NOT NULL AND a.started_at <= r.started_at AND (a.ended_at IS NULL OR r.started_at <= a.ended_at)
),
errors AS (
  SELECT proc_name, run_id, message, count(*) OVER run AS n_errors,
    row_number() OVER (run ORDER BY ts, event_id) AS rn
  FROM ev WHERE kind = 'error' WINDOW run AS (PARTITION BY proc_name, run_id)
)
SELECT c.proc_name, c.run_id, c.jkey, c.run_ts, e.n_errors, e.message AS first_error
FROM cands c JOIN errors e ON e.proc_name = c.proc_name AND e.run_id = c.run_id AND e.rn = 1
JOIN outc o ON o.jkey = c.jkey AND o.run_ts = c.run_ts AND o.stat = 'success'
WHERE c.rn = 1
