SELECT jid, "column", value FROM (
  SELECT jid, 'active' AS "column", active AS value FROM job_rules
  UNION ALL SELECT jid, 'workdays', workdays FROM job_rules
) WHERE value IS NOT NULL AND lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) NOT IN ('true', 'false')
