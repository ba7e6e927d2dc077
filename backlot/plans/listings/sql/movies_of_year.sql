SELECT * FROM movie WHERE year = 2019 AND incolor = 't'
