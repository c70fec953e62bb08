SELECT proc_name, CAST(started_at AS DATE) AS day, count(*) AS n_runs,
  count(*) FILTER (WHERE n_errors > 0) AS n_failed, count(*) FILTER (WHERE ended_at IS NULL) AS n_unfinished,
  (count(*) FILTER (WHERE n_errors > 0)) / count(*) AS error_rate
FROM runs WHERE started_at IS NOT NULL GROUP BY 1, 2
