SELECT * FROM outc
