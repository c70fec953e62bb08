SELECT a.jkey, a.run_ts, a.started_at,
  CASE WHEN a.jkey IN (SELECT jid FROM job_rules) THEN 'off_plan' ELSE 'unknown_rule' END AS reason
FROM att a WHERE NOT EXISTS (SELECT 1 FROM occ o WHERE o.jkey = a.jkey AND o.run_ts = a.run_ts)
