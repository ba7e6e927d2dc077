SELECT title, year, name
FROM starsin
JOIN movie ON title = movietitle AND year = movieyear
JOIN moviestar ON name = starname
