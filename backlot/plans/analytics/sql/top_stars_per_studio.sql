WITH roles AS (
    SELECT DISTINCT studioname, starname, title, year
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear
    WHERE starname IN (SELECT name FROM moviestar) AND studioname IN (SELECT name FROM studio)
)
SELECT studioname, (row_number() OVER (PARTITION BY studioname ORDER BY count(*) DESC, starname))::INT AS place,
       starname, count(*) AS movie_cnt, min(year) AS first_year, max(year) AS last_year
FROM roles
GROUP BY studioname, starname
QUALIFY place <= 5
