SELECT lid, 'null_key' AS kind, jkey, run_ts FROM outcome_log WHERE run_ts IS NULL
UNION ALL
SELECT l.lid, 'duplicate', l.jkey, l.run_ts FROM outcome_log l
WHERE l.run_ts IS NOT NULL AND EXISTS (SELECT 1 FROM outcome_log m WHERE m.jkey = l.jkey AND m.run_ts = l.run_ts AND m.lid <> l.lid)
UNION ALL
SELECT lid, 'orphan', jkey, run_ts FROM outcome_log WHERE jkey NOT IN (SELECT jid FROM job_rules)
