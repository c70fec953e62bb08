SELECT CAST(row_number() OVER (ORDER BY o.run_ts, o.class NULLS FIRST, o.hierarchy NULLS FIRST, o.jkey) AS INTEGER) AS position,
  o.jkey, o.run_ts,
  CASE WHEN a.ended_at <= TIMESTAMP '2025-02-14 09:00:00' THEN CASE WHEN a.error_message IS NOT NULL THEN 'failure' ELSE 'success' END
       WHEN a.started_at <= TIMESTAMP '2025-02-14 09:00:00' THEN 'running' ELSE 'not_started' END AS stat,
  CASE WHEN a.ended_at <= TIMESTAMP '2025-02-14 09:00:00' THEN coalesce(a.error_message, 'job ran successfully') END AS descr
FROM occ o LEFT JOIN att a ON a.jkey = o.jkey AND a.run_ts = o.run_ts
WHERE o.run_ts BETWEEN TIMESTAMP '2025-02-14 08:45:00' AND TIMESTAMP '2025-02-14 09:00:00'
