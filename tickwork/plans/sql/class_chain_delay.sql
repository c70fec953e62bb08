levels AS (
  SELECT r.class, a.run_ts, r.hierarchy, count(*) AS n, max(a.ended_at) AS last,
    max(greatest(epoch_us(a.ended_at) - epoch_us(a.started_at), 0)) AS took
  FROM att a JOIN job_rules r ON r.jid = a.jkey
  WHERE r.class IS NOT NULL AND r.hierarchy IS NOT NULL AND a.ended_at IS NOT NULL
  GROUP BY ALL
),
chains AS (
  SELECT class, run_ts, CAST(sum(n) AS BIGINT) AS n_runs, count(*) AS n_levels, run_ts + to_microseconds(CAST(sum(took) AS BIGINT)) AS ordered_end, max(last) AS actual_end
  FROM levels GROUP BY class, run_ts
)
SELECT *, (epoch_us(ordered_end) - epoch_us(actual_end)) / 1e6 AS delay_s FROM chains
