SELECT jid, field, pos, token FROM tokens
