WITH winners AS (
    SELECT title, year, length, nullif(incolor, '') AS incolor, nullif(studioname, '') AS studioname, producerno, seq
    FROM movie_inserts
    WHERE title <> '' AND year IS NOT NULL
      AND (coalesce(studioname, '') = '' OR studioname IN (SELECT name FROM studio))
      AND (producerno IS NULL OR producerno IN (SELECT certno FROM movieexec))
    QUALIFY seq = max(seq) OVER (PARTITION BY title, year)
)
SELECT * EXCLUDE (seq),
       if(EXISTS (FROM movie m WHERE m.title = w.title AND m.year = w.year), 'update', 'insert') AS action, seq
FROM winners w
UNION ALL
SELECT *, 'keep', NULL FROM movie ANTI JOIN winners USING (title, year)
