SELECT * FROM occ
