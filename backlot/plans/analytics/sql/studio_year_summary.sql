WITH movies AS (
    SELECT grouping(studioname, year) AS depth, studioname, year, count(*) AS movie_cnt,
           count(*) FILTER (incolor = 't') AS color_cnt, avg(length) AS avg_length
    FROM movie
    GROUP BY ROLLUP (studioname, year)
), credits AS (
    SELECT grouping(studioname, year) AS depth, studioname, year, count(*) AS credit_cnt,
           count(DISTINCT starname) AS star_cnt
    FROM movie JOIN starsin ON movietitle = title AND movieyear = year
    GROUP BY ROLLUP (studioname, year)
)
SELECT CASE m.depth WHEN 0 THEN 'year' WHEN 1 THEN 'studio' ELSE 'all' END AS level, m.studioname, m.year,
       movie_cnt, color_cnt, avg_length, coalesce(credit_cnt, 0) AS credit_cnt, coalesce(star_cnt, 0) AS star_cnt
FROM movies m
LEFT JOIN credits c
  ON c.depth = m.depth AND c.studioname IS NOT DISTINCT FROM m.studioname AND c.year IS NOT DISTINCT FROM m.year
