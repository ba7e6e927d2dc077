SELECT m.studioname, m.title, m.year, m.length, e.name AS producer
FROM movie m
JOIN studio s ON s.name = m.studioname
JOIN movieexec e ON e.certno = m.producerno
ORDER BY m.studioname, m.year, m.title
