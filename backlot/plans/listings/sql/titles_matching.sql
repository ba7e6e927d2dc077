SELECT * FROM movie WHERE title LIKE '%The _% of %'
