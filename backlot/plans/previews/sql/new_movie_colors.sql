WITH new_movies AS (
    SELECT * FROM movie_inserts ANTI JOIN movie USING (title, year)
    WHERE title <> '' AND year IS NOT NULL
      AND (coalesce(studioname, '') = '' OR studioname IN (SELECT name FROM studio))
      AND (producerno IS NULL OR producerno IN (SELECT certno FROM movieexec))
    QUALIFY seq = min(seq) OVER (PARTITION BY title, year)
)
SELECT seq, title, year, coalesce(nullif(incolor, ''), 't') AS incolor FROM new_movies
