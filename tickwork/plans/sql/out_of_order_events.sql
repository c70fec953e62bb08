SELECT * FROM (
  SELECT e.event_id, e.proc_name, e.run_id, e.ts,
    (SELECT CAST(floor(epoch_us(max(p.ts) - e.ts) / 1000000) AS BIGINT) FROM ev p
      WHERE p.proc_name = e.proc_name AND p.run_id = e.run_id AND p.event_id < e.event_id AND p.ts > e.ts) AS delay_s
  FROM ev e
) WHERE delay_s IS NOT NULL
