SELECT jkey, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_runs, count(DISTINCT day) AS n_days,
  min(run_ts) AS first_run, max(run_ts) AS last_run
FROM occ GROUP BY 1, 2
