SELECT row_number() OVER (ORDER BY st_time, jkey) AS qid, jkey, title, sp_name, st_time, run_ts,
  false AS running, day, class, hierarchy
FROM occ WHERE day = DATE '2025-02-14'
