r AS (SELECT jkey, run_ts, lower(regexp_replace(sp_name, '^\s+|\s+$', '', 'g')) AS procedure FROM occ WHERE sp_name IS NOT NULL),
n AS (SELECT jkey, count(*) AS n FROM r GROUP BY jkey),
both_run AS (
  SELECT a.jkey AS jid, b.jkey AS covered_by, a.procedure, count(*) AS shared
  FROM r a JOIN r b ON a.procedure = b.procedure AND a.run_ts = b.run_ts AND a.jkey <> b.jkey GROUP BY ALL
)
SELECT jid, covered_by, procedure, x.n AS n_runs, y.n - x.n AS n_extra
FROM both_run JOIN n x ON x.jkey = jid JOIN n y ON y.jkey = covered_by
WHERE shared = x.n AND (y.n > x.n OR covered_by < jid)
