SELECT jid, day, n_sources FROM run_dates
