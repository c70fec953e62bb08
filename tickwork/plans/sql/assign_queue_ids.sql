SELECT row_number() OVER (ORDER BY run_ts, class NULLS FIRST, hierarchy NULLS FIRST, jkey) AS qid, jkey, run_ts FROM occ
