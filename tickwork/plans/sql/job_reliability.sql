SELECT jkey, count(*) AS n_attempts, count(ended_at) AS n_finished,
  count(*) FILTER (WHERE ended_at IS NOT NULL AND error_message IS NOT NULL) AS n_failed,
  CASE WHEN count(ended_at) > 0 THEN (count(*) FILTER (WHERE ended_at IS NOT NULL AND error_message IS NOT NULL)) / count(ended_at) END AS failure_rate,
  avg(epoch_us(ended_at - started_at) / 1e6) AS mean_duration_s,
  max(epoch_us(ended_at - started_at) / 1e6) AS max_duration_s
FROM att GROUP BY jkey
