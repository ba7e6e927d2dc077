SELECT name, count(*) AS cnt
FROM studio JOIN movie ON studioname = name
GROUP BY name
ORDER BY name
