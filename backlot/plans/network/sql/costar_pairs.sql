WITH roles AS (
    SELECT DISTINCT name, title, year
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear JOIN moviestar ON name = starname
)
SELECT a.name AS star_a, b.name AS star_b, count(*) AS shared_cnt, min(year) AS first_year, max(year) AS last_year
FROM roles a JOIN roles b USING (title, year)
WHERE a.name < b.name
GROUP BY ALL
HAVING count(*) > 1
