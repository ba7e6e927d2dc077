SELECT movietitle AS title, movieyear AS year, count(*) AS actor_cnt,
       string_agg(name, ', ' ORDER BY birthdate DESC NULLS FIRST, name) AS actors
FROM starsin LEFT JOIN moviestar ON name = starname
WHERE movietitle IS NOT NULL AND movieyear IS NOT NULL
GROUP BY movietitle, movieyear
