SELECT hid, holiday, day AS day_text FROM holiday_list WHERE hid NOT IN (SELECT hid FROM holidays)
