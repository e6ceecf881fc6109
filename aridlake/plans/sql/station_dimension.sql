SELECT * FROM sdim
