WITH roles AS (
    SELECT DISTINCT name, title, year
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear JOIN moviestar ON name = starname
), casts AS (
    SELECT *, count(*) OVER (PARTITION BY title, year) AS size FROM roles QUALIFY size >= 3
)
SELECT a.title AS title_a, a.year AS year_a, b.title AS title_b, b.year AS year_b, count(*)::INT AS shared_cnt,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM casts a JOIN casts b USING (name)
WHERE a.title < b.title OR (a.title = b.title AND a.year < b.year)
GROUP BY a.title, a.year, a.size, b.title, b.year, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
