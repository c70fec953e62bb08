SELECT jkey, count(*) AS n, avg(epoch_us(started_at - run_ts) / 1e6) AS mean_delay_s,
  max(epoch_us(started_at - run_ts) / 1e6) AS max_delay_s,
  count(*) FILTER (WHERE epoch_us(started_at - run_ts) / 1e6 > 900) AS n_late
FROM att GROUP BY jkey
