cands AS (
  SELECT r.proc_name, r.run_id, a.jkey, a.run_ts,
    row_number() OVER (PARTITION BY r.proc_name, r.run_id ORDER BY a.started_at DESC, a.jkey, a.run_ts) AS rn
  FROM runs r
  JOIN job_rules j ON lower(regexp_replace(j.sp_name, '^\s+|\s+$', '', 'g')) = r.proc_name
  JOIN att a ON a.jkey = j.jid
  WHERE r.started_at IS NOT NULL AND a.started_at <= r.started_at AND (a.ended_at IS NULL OR r.started_at <= a.ended_at)
)
SELECT r.proc_name, r.run_id, c.jkey, c.run_ts
FROM runs r LEFT JOIN cands c ON c.proc_name = r.proc_name AND c.run_id = r.run_id AND c.rn = 1
WHERE r.started_at IS NOT NULL
