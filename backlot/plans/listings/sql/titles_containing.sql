SELECT * FROM movie WHERE title LIKE '%\%%' ESCAPE '\'
