SELECT * FROM dash WHERE date_complete >= (SELECT d1 FROM span) - INTERVAL 7 DAY
