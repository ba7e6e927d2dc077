WITH roles AS (
    SELECT DISTINCT name, title, year, studioname
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear JOIN moviestar ON name = starname
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY year, title) - 1 AS pos,
           row_number() OVER (PARTITION BY name, studioname ORDER BY year, title) AS studio_pos
    FROM roles
)
SELECT name, min(pos) AS start_pos, studioname, count(*) AS span, min(year) AS first_year, max(year) AS last_year
FROM numbered
GROUP BY name, studioname, pos - studio_pos
