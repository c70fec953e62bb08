SELECT jid, field, pos, token, reason FROM invalid
