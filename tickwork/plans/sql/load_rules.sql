SELECT * FROM typed_rules
