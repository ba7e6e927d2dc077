WITH requests AS (
    SELECT DISTINCT seq, title, year, name,
           NOT EXISTS (FROM movie m WHERE m.title = r.title AND m.year = r.year) AS created,
           (SELECT count(*) FROM starsin WHERE movietitle = title AND movieyear = year) AS old_cast
    FROM starplays_inserts r
    WHERE title <> '' AND year IS NOT NULL AND name <> ''
)
SELECT title, year, created, count(*) AS added_cnt, old_cast + count(*) AS cast_cnt,
       count(DISTINCT name) FILTER (name NOT IN (SELECT name FROM moviestar)) AS new_star_cnt
FROM requests
WHERE NOT created
   OR (EXISTS (FROM movie JOIN movieexec ON certno = producerno) AND EXISTS (FROM movie JOIN studio s ON s.name = studioname))
GROUP BY title, year, created, old_cast
