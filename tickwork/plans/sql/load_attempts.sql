SELECT * FROM att
