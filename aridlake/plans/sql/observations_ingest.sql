SELECT * FROM obs
