ordered AS (
  SELECT *, row_number() OVER (PARTITION BY proc_name, run_id ORDER BY ts, event_id) AS seq FROM ev
),
secs AS (
  SELECT proc_name, run_id, seq, ts, section,
    lead(seq) OVER (PARTITION BY proc_name, run_id ORDER BY seq) AS next_seq,
    lead(ts) OVER (PARTITION BY proc_name, run_id ORDER BY seq) AS next_ts
  FROM ordered WHERE kind = 'section'
),
tl AS (
  SELECT s.proc_name, s.section, s.ts AS started_at,
    coalesce(s.next_ts, (SELECT min(o.ts) FROM ordered o WHERE o.proc_name = s.proc_name AND o.run_id = s.run_id
                                                            AND o.kind = 'run_end' AND o.seq > s.seq)) AS ended_at,
    (SELECT arg_min(o.message, o.seq) FROM ordered o WHERE o.proc_name = s.proc_name AND o.run_id = s.run_id
        AND o.kind = 'error' AND o.seq > s.seq AND (s.next_seq IS NULL OR o.seq < s.next_seq)) AS error
  FROM secs s
)
SELECT proc_name, section, count(*) AS n, count(ended_at) AS n_closed,
  avg(epoch_us(ended_at - started_at) / 1e6) AS mean_s, max(epoch_us(ended_at - started_at) / 1e6) AS max_s,
  count(error) AS n_errors
FROM tl GROUP BY proc_name, section
