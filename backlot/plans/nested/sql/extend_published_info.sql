WITH movies AS (
    SELECT 1 AS run, NULL::BIGINT AS seq, title, year, studioname, producerno FROM movie
    UNION ALL
    SELECT 2, seq, title, year, nullif(studioname, ''), producerno FROM movie_inserts
    WHERE title <> '' AND year IS NOT NULL
), sent AS (
    SELECT 'studio_movies' AS list_name, studioname AS parent, title AS item, year, run, seq
    FROM movies SEMI JOIN studio ON name = studioname
    UNION ALL
    SELECT 'exec_movies', producerno::TEXT, title, year, run, seq FROM movies SEMI JOIN movieexec ON certno = producerno
    UNION ALL
    SELECT 'exec_studios', presno::TEXT, name, NULL, 1, NULL FROM studio SEMI JOIN movieexec ON certno = presno
    UNION ALL
    SELECT 'studio_stars', studioname, name, NULL, 2, seq FROM starplays_inserts JOIN movie USING (title, year)
    WHERE title <> '' AND name <> '' AND name IN (SELECT name FROM moviestar)
        AND studioname IN (SELECT name FROM studio)
), kept AS (
    FROM sent QUALIFY row_number() OVER (PARTITION BY list_name, parent, item, year ORDER BY run, seq) = 1
)
SELECT list_name, parent,
       (row_number() OVER (PARTITION BY list_name, parent ORDER BY run, seq, year, item) - 1)::INT AS pos,
       item, year, run
FROM kept
