SELECT jid, is_monthly, is_weekly, is_daily, workdays, policy FROM plannable
