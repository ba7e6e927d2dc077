SELECT * FROM movie WHERE studioname IS NOT NULL AND producerno IS NULL
