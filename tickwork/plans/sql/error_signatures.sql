SELECT regexp_replace(lower(regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1), '^\s+|\s+$', '', 'g')), '[0-9]+', '#', 'g') AS signature,
  count(*) AS n_failures, count(DISTINCT jkey) AS n_rules, min(ended_at) AS first_seen, max(ended_at) AS last_seen
FROM att WHERE ended_at IS NOT NULL AND error_message IS NOT NULL GROUP BY 1
