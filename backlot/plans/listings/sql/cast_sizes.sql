SELECT title, year, count(movietitle) AS credit_cnt
FROM movie LEFT JOIN starsin ON movietitle = title AND movieyear = year
GROUP BY title, year
