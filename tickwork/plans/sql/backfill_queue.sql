first_log AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY jkey, run_ts ORDER BY lid) AS rn FROM outcome_log WHERE run_ts IS NOT NULL
  ) WHERE rn = 1
),
st AS (
  SELECT o.jkey, o.run_ts,
    CASE WHEN a.jkey IS NOT NULL THEN CASE WHEN a.ended_at IS NULL THEN 'running' WHEN a.error_message IS NOT NULL THEN 'failure' ELSE 'success' END
         WHEN l.jkey IS NOT NULL THEN lower(regexp_replace(l.stat, '^\s+|\s+$', '', 'g'))
         ELSE 'missed' END AS status,
    CASE WHEN a.jkey IS NOT NULL THEN a.started_at WHEN l.jkey IS NOT NULL THEN l.started_at END AS started_at,
    CASE WHEN a.jkey IS NOT NULL THEN a.ended_at WHEN l.jkey IS NOT NULL THEN l.ended_at END AS ended_at
  FROM occ o
  LEFT JOIN att a ON a.jkey = o.jkey AND a.run_ts = o.run_ts
  LEFT JOIN first_log l ON l.jkey = o.jkey AND l.run_ts = o.run_ts
),
s AS (SELECT st.jkey, st.run_ts, st.status, o.class, o.hierarchy, st.status IN ('failure', 'missed') AS bad
      FROM st JOIN occ o ON o.jkey = st.jkey AND o.run_ts = st.run_ts),
again AS (
  SELECT s.*, (SELECT f.jkey FROM s f WHERE f.bad AND f.class = s.class AND f.run_ts = s.run_ts AND f.hierarchy < s.hierarchy
               ORDER BY f.hierarchy, f.jkey LIMIT 1) AS cause
  FROM s
)
SELECT row_number() OVER (ORDER BY run_ts, class NULLS FIRST, hierarchy NULLS FIRST, jkey) AS position, jkey, run_ts,
  CASE WHEN bad THEN status ELSE 'upstream' END AS reason, CASE WHEN NOT bad THEN cause END AS caused_by
FROM again WHERE bad OR cause IS NOT NULL
