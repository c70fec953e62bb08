SELECT jid, run_hr, run_mn, printf('%02d:%02d:00', run_hr, run_mn) AS st_time FROM run_times
