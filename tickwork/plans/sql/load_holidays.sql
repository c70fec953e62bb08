SELECT hid, holiday, day FROM holidays
