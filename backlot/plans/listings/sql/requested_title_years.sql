SELECT title, CASE count(year) WHEN 0 THEN 'NO_DATA_FOUND' WHEN 1 THEN 'OK' ELSE 'TOO_MANY_ROWS' END AS status,
       count(year) AS match_cnt, CASE WHEN count(year) = 1 THEN min(year) END AS year
FROM (SELECT DISTINCT title FROM starplays_inserts WHERE title <> '') LEFT JOIN movie USING (title)
GROUP BY title
