SELECT jkey, run_ts, ended_at, first_delivered_at,
  CAST(floor(epoch_us(first_delivered_at - ended_at) / 1000000) AS BIGINT) AS lag_s
FROM att WHERE ended_at IS NOT NULL AND first_delivered_at > ended_at + INTERVAL 15 MINUTE
