hist AS (
  SELECT jkey, epoch_us(ended_at - started_at) / 1e6 AS d FROM att
  WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND ended_at >= started_at
    AND ended_at < TIMESTAMP '2025-02-14 10:00:00'
),
per_rule AS (SELECT jkey, count(*) AS n_history, sum(d) AS rs FROM hist GROUP BY jkey),
per_proc AS (
  SELECT lower(regexp_replace(r.sp_name, '^\s+|\s+$', '', 'g')) AS proc, sum(h.n_history) AS pn, sum(h.rs) AS ps
  FROM per_rule h JOIN rules_d r ON r.jid = h.jkey GROUP BY proc
),
fc AS (
  SELECT o.jkey, o.run_ts, o.title, o.sp_name, coalesce(h.n_history, 0) AS n_history,
    CASE WHEN coalesce(h.n_history, 0) > 0 THEN h.rs / h.n_history ELSE p.ps / p.pn END AS expected_seconds,
    CASE WHEN coalesce(h.n_history, 0) > 0 THEN 'rule' WHEN p.pn > 0 THEN 'procedure' END AS basis
  FROM occ o LEFT JOIN per_rule h ON h.jkey = o.jkey LEFT JOIN per_proc p ON p.proc = lower(regexp_replace(o.sp_name, '^\s+|\s+$', '', 'g'))
  WHERE o.run_ts >= TIMESTAMP '2025-02-14 10:00:00'
)
SELECT *, run_ts + to_seconds(CAST(floor(expected_seconds) AS BIGINT)) AS expected_end FROM fc
