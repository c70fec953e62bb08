SELECT r.jid,
  CASE WHEN r.jid NOT IN (SELECT jid FROM typed_rules) THEN 'rejected'
       WHEN r.jid IN (SELECT jid FROM invalid) THEN 'invalid'
       ELSE 'no_dates' END AS reason
FROM job_rules r
WHERE (r.active IS NULL
       OR lower(regexp_replace(r.active, '^\s+|\s+$', '', 'g')) = 'true'
       OR lower(regexp_replace(r.active, '^\s+|\s+$', '', 'g')) <> 'false')
  AND r.jid NOT IN (SELECT jkey FROM occ)
