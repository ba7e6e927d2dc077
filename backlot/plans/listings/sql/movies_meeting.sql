SELECT * FROM movie WHERE year >= 2000 AND length >= 100
