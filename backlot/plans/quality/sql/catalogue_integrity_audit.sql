SELECT 'movie_studio' AS rule, count(*) AS row_cnt,
       count(studioname) FILTER (studioname NOT IN (SELECT name FROM studio)) AS violation_cnt
FROM movie
UNION ALL
SELECT 'movie_producer', count(*), count(producerno) FILTER (producerno NOT IN (SELECT certno FROM movieexec)) FROM movie
UNION ALL
SELECT 'movie_year', count(*), count(*) FILTER (year NOT BETWEEN 1900 AND 2025) FROM movie
UNION ALL
SELECT 'movie_length', count(*), count(*) FILTER (length NOT BETWEEN 50 AND 300) FROM movie
UNION ALL
SELECT 'studio_president', count(*), count(presno) FILTER (presno NOT IN (SELECT certno FROM movieexec)) FROM studio
UNION ALL
SELECT 'moviestar_gender', count(*), count(*) FILTER (gender NOT IN ('male', 'female')) FROM moviestar
UNION ALL
SELECT 'starsin_star', count(*), count(starname) FILTER (starname NOT IN (SELECT name FROM moviestar)) FROM starsin
UNION ALL
SELECT 'starsin_movie', count(*), count(*) FILTER (movietitle IS NOT NULL AND movieyear IS NOT NULL AND title IS NULL)
FROM starsin LEFT JOIN movie ON title = movietitle AND year = movieyear
UNION ALL
SELECT 'starsin_null', count(*), count(*) FILTER (movietitle IS NULL OR movieyear IS NULL OR starname IS NULL) FROM starsin
UNION ALL
SELECT 'starsin_repeat', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM starsin)) FROM starsin
