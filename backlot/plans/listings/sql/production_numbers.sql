SELECT studioname, row_number() OVER (PARTITION BY studioname ORDER BY year, title) AS n, title, year
FROM movie
WHERE studioname IS NOT NULL
