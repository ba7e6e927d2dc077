SELECT m.title, m.year, p.name AS producer, b.name AS president
FROM movie m
LEFT JOIN movieexec p ON p.certno = m.producerno
LEFT JOIN studio s ON s.name = m.studioname
LEFT JOIN movieexec b ON b.certno = s.presno
