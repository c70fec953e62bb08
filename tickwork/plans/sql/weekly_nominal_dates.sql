SELECT jid, nominal_date FROM weekly
