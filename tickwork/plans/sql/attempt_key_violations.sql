slots AS (SELECT jkey, run_ts, count(*) AS n_rows FROM run_attempts GROUP BY jkey, run_ts)
SELECT 'duplicate' AS kind, jkey, run_ts, n_rows FROM slots WHERE n_rows > 1
UNION ALL
SELECT 'orphan', jkey, run_ts, n_rows FROM slots WHERE jkey NOT IN (SELECT jid FROM job_rules)
