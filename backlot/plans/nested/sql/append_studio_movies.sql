WITH candidates AS (
    SELECT i.studioname, i.title, i.year, i.seq
    FROM movie_inserts i ANTI JOIN movie m USING (title, year)
    WHERE i.title <> '' AND i.year IS NOT NULL AND i.studioname IN (SELECT name FROM studio)
    QUALIFY i.seq = min(i.seq) OVER (PARTITION BY i.title, i.year)
), elements AS (
    SELECT studioname, title, year, seq IS NOT NULL AS appended,
           row_number() OVER (PARTITION BY studioname ORDER BY seq NULLS FIRST, year, title) - 1 AS pos
    FROM (SELECT studioname, title, year, NULL AS seq FROM movie UNION ALL FROM candidates)
)
SELECT name, pos::INT AS pos, title, year, appended
FROM studio LEFT JOIN elements ON studioname = name
