SELECT * FROM dash
