SELECT jkey, min(run_ts) AS next_run_ts, count(*) AS runs_left
FROM occ WHERE run_ts >= TIMESTAMP '2025-02-14 10:00:00' GROUP BY jkey
