SELECT jid, nominal_date FROM monthly
