SELECT DISTINCT m.jid, m.token, m.month, m.nominal_date
FROM month_end m JOIN plannable p USING (jid)
WHERE m.nominal_date >= m.month
