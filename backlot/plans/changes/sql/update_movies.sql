WITH judged AS (
    SELECT f.seq, m.title, m.year, m.length AS stored_length, m.studioname, m.producerno,
           try_cast(f.length AS INT) AS new_length, nullif(f.sname, '') AS new_studioname, f.pno AS new_producerno,
           CASE WHEN NOT regexp_full_match(f.year, '[0-9]{0,9}') OR NOT regexp_full_match(f.length, '[0-9]{0,9}')
                     THEN 'OTHER'
                WHEN nullif(f.title, '') IS NULL OR nullif(f.year, '') IS NULL THEN 'NOT_NULL'
                WHEN m.title IS NULL THEN 'NOT_FOUND'
                WHEN f.sname <> '' AND f.sname NOT IN (SELECT name FROM studio) THEN 'FK_PARENT'
                WHEN f.pno IS NOT NULL AND f.pno NOT IN (SELECT certno FROM movieexec) THEN 'FK_PARENT'
                ELSE 'OK' END AS status
    FROM movie_forms f LEFT JOIN movie m ON m.title = f.title AND m.year = try_cast(f.year AS INT)
    WHERE f.submit = '갱신'
)
SELECT seq, status, title, year,
       lag(new_length, 1, stored_length) OVER same_movie AS old_length,
       lag(new_studioname, 1, studioname) OVER same_movie AS old_studioname,
       lag(new_producerno, 1, producerno) OVER same_movie AS old_producerno,
       new_length, new_studioname, new_producerno
FROM judged
WHERE status = 'OK'
WINDOW same_movie AS (PARTITION BY title, year ORDER BY seq)
UNION ALL BY NAME
SELECT seq, status FROM judged WHERE status <> 'OK'
