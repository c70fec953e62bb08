SELECT jid, cadence, nominal_date, day AS run_day, policy, CAST(day - nominal_date AS INTEGER) AS shift_days
FROM rolled
WHERE NOT workday AND policy IN ('next', 'prev') AND day BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
