SELECT producerno, count(*) AS movie_cnt
FROM movie JOIN movieexec ON certno = producerno
GROUP BY producerno
HAVING count(*) >= 2
