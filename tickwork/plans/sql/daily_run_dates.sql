SELECT jid, day FROM daily
