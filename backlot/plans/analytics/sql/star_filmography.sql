WITH roles AS (
    SELECT DISTINCT name, title, year, studioname
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear JOIN moviestar ON name = starname
)
SELECT name, row_number() OVER career AS n, title, year, studioname, count(*) OVER (PARTITION BY name) AS movie_cnt,
       year::BIGINT - lag(year) OVER career AS gap_years
FROM roles
WINDOW career AS (PARTITION BY name ORDER BY year, title)
