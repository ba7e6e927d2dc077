WITH posts AS (
    SELECT title, year, producerno AS certno, 'producer' AS post FROM movie
    UNION ALL
    SELECT title, year, presno, 'president' FROM movie JOIN studio ON name = studioname
), holders AS (
    SELECT title, year, certno, name, bool_or(post = 'producer') AS is_producer, bool_or(post = 'president') AS is_president
    FROM posts JOIN movieexec USING (certno)
    GROUP BY ALL
)
SELECT holders.*, count(*) AS credit_cnt
FROM holders JOIN starsin ON movietitle = title AND movieyear = year AND starname = name
GROUP BY ALL
