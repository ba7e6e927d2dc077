SELECT * FROM movie WHERE length BETWEEN 90 AND 120
