WITH casts AS (
    SELECT movietitle AS title, movieyear AS year,
           list({name: name, gender: gender, birthdate: birthdate, credit_cnt: credit_cnt}
                ORDER BY birthdate DESC NULLS FIRST, name) AS stars
    FROM (SELECT *, count(*) AS credit_cnt FROM starsin GROUP BY ALL) JOIN moviestar ON name = starname
    GROUP BY ALL
)
SELECT m.title, m.year, m.length,
       CASE WHEN s.name IS NOT NULL
            THEN {name: s.name, address: s.address, president: if(b.certno IS NULL, 'Unknown', b.name)} END AS studio,
       if(p.certno IS NULL, 'Unknown', p.name) AS producer,
       coalesce(c.stars, []) AS stars
FROM movie m
LEFT JOIN studio s ON s.name = m.studioname
LEFT JOIN movieexec b ON b.certno = s.presno
LEFT JOIN movieexec p ON p.certno = m.producerno
LEFT JOIN casts c ON c.title = m.title AND c.year = m.year
