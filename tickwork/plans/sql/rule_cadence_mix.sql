SELECT cadence, policy, workdays, count(*) AS n_rules, sum(n_t) AS n_times FROM (
  SELECT CASE WHEN is_monthly AND is_weekly THEN 'monthly+weekly' WHEN is_monthly THEN 'monthly'
              WHEN is_weekly THEN 'weekly' ELSE 'daily' END AS cadence,
    policy, workdays, (SELECT count(*) FROM run_times t WHERE t.jid = p.jid) AS n_t
  FROM plannable p
) GROUP BY cadence, policy, workdays
