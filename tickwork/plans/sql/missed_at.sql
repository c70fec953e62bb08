SELECT o.jkey, o.run_ts,
  CAST(floor(epoch_us(TIMESTAMP '2025-02-14 10:00:00' - o.run_ts) / 60000000) AS BIGINT) AS minutes_overdue
FROM occ o
WHERE o.run_ts < TIMESTAMP '2025-02-14 09:45:00'
  AND NOT EXISTS (SELECT 1 FROM att a WHERE a.jkey = o.jkey AND a.run_ts = o.run_ts AND a.started_at <= TIMESTAMP '2025-02-14 10:00:00')
  AND NOT EXISTS (SELECT 1 FROM outcome_log l WHERE l.jkey = o.jkey AND l.run_ts = o.run_ts)
