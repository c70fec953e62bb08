SELECT * FROM ev
