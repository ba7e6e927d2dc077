SELECT movietitle, movieyear, starname, count(*) AS copies,
       title IS NOT NULL AS movie_known, name IS NOT NULL AS star_known,
       CASE WHEN movietitle IS NULL OR movieyear IS NULL OR starname IS NULL THEN 'NOT_NULL'
            WHEN title IS NULL OR name IS NULL THEN 'FK_PARENT'
            ELSE 'OK' END AS status
FROM starsin
LEFT JOIN movie ON title = movietitle AND year = movieyear
LEFT JOIN moviestar ON name = starname
GROUP BY ALL
