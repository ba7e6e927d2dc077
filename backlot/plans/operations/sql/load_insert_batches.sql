WITH stars_1 AS (
    SELECT name FROM moviestar UNION SELECT name FROM star_inserts WHERE name <> ''
), valid AS (
    SELECT i.title, i.year, nullif(i.studioname, '') AS studioname
    FROM movie_inserts i ANTI JOIN movie m USING (title, year)
    WHERE i.title <> '' AND i.year IS NOT NULL AND EXISTS (FROM movieexec)
      AND (coalesce(i.studioname, '') = '' OR i.studioname IN (SELECT name FROM studio))
      AND (i.producerno IS NULL OR i.producerno IN (SELECT certno FROM movieexec))
), used_studios AS (
    SELECT studioname FROM movie JOIN studio ON name = studioname
    UNION
    SELECT studioname FROM valid WHERE studioname IS NOT NULL
), added AS (
    SELECT title, year FROM valid WHERE EXISTS (FROM used_studios)
), movies_2 AS (
    SELECT title, year FROM movie UNION FROM added
), requests AS (
    SELECT DISTINCT seq, title, year, name
    FROM starplays_inserts r
    WHERE title <> '' AND year IS NOT NULL AND name <> ''
      AND (EXISTS (FROM movies_2 m WHERE m.title = r.title AND m.year = r.year)
           OR (EXISTS (FROM used_studios)
               AND (EXISTS (FROM added) OR EXISTS (FROM movie JOIN movieexec ON certno = producerno))))
), counts(stage, table_name, rows_before, rows_after) AS (
    VALUES (1, 'moviestar', (SELECT count(*) FROM moviestar), (SELECT count(*) FROM stars_1)),
           (2, 'movie', (SELECT count(*) FROM movie), (SELECT count(*) FROM movies_2)),
           (3, 'movie', (SELECT count(*) FROM movies_2),
               (SELECT count(*) FROM (FROM movies_2 UNION SELECT title, year FROM requests))),
           (3, 'moviestar', (SELECT count(*) FROM stars_1),
               (SELECT count(*) FROM (FROM stars_1 UNION SELECT name FROM requests))),
           (3, 'starsin', (SELECT count(*) FROM starsin),
               (SELECT count(*) FROM starsin) + (SELECT count(*) FROM requests))
)
SELECT stage, table_name, rows_before, rows_after - rows_before AS rows_added, rows_after FROM counts
