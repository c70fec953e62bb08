SELECT * FROM rules_d
