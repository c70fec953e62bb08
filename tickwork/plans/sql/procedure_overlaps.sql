SELECT lower(regexp_replace(sp_name, '^\s+|\s+$', '', 'g')) AS procedure, run_ts, count(DISTINCT jkey) AS n_rules,
  list_sort(list(DISTINCT jkey)) AS jkeys
FROM occ WHERE sp_name IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT jkey) >= 2
