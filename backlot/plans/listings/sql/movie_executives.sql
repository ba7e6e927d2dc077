SELECT title, year, studioname, p.name AS producer, b.name AS boss
FROM movie
JOIN movieexec p ON p.certno = producerno
JOIN studio s ON s.name = studioname
JOIN movieexec b ON b.certno = s.presno
