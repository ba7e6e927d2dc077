SELECT m.title, m.year, m.length, p.name AS producer, b.name AS boss,
       (SELECT count(*) FROM starsin c WHERE c.movietitle = m.title AND c.movieyear = m.year) AS actor_cnt,
       (SELECT string_agg(a.name, ', ' ORDER BY a.birthdate DESC NULLS FIRST, a.name)
        FROM starsin c JOIN moviestar a ON a.name = c.starname
        WHERE c.movietitle = m.title AND c.movieyear = m.year) AS actors
FROM movie m
JOIN movieexec p ON p.certno = m.producerno
JOIN studio s ON s.name = m.studioname
JOIN movieexec b ON b.certno = s.presno
ORDER BY m.year, m.length NULLS LAST, m.title
