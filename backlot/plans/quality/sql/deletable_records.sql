SELECT 'movie' AS table_name, concat(title, '|', year) AS record_key
FROM movie WHERE NOT EXISTS (FROM starsin WHERE movietitle = title AND movieyear = year)
UNION ALL
SELECT 'moviestar', name FROM moviestar WHERE NOT EXISTS (FROM starsin WHERE starname = name)
UNION ALL
SELECT 'studio', name FROM studio WHERE NOT EXISTS (FROM movie WHERE studioname = name)
UNION ALL
SELECT 'movieexec', certno::VARCHAR
FROM movieexec
WHERE NOT EXISTS (FROM movie WHERE producerno = certno) AND NOT EXISTS (FROM studio WHERE presno = certno)
