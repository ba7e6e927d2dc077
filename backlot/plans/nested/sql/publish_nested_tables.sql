SELECT 'studioinfo' AS table_name, count(DISTINCT name) AS parent_cnt, count(title) AS movie_cnt
FROM studio LEFT JOIN movie ON studioname = name
UNION ALL
SELECT 'movieexecinfo', count(DISTINCT certno), count(title) FROM movieexec LEFT JOIN movie ON producerno = certno
