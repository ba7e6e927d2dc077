WITH new_movies AS (
    SELECT title, year, producerno, seq FROM movie_inserts ANTI JOIN movie USING (title, year)
    WHERE title <> '' AND year IS NOT NULL
      AND (coalesce(studioname, '') = '' OR studioname IN (SELECT name FROM studio))
      AND (producerno IS NULL OR producerno IN (SELECT certno FROM movieexec))
    QUALIFY seq = min(seq) OVER (PARTITION BY title, year)
), lists AS (
    SELECT producerno, list({title: title, year: year} ORDER BY seq NULLS FIRST, year, title) AS movies
    FROM (SELECT title, year, producerno, NULL AS seq FROM movie UNION ALL FROM new_movies)
    GROUP BY ALL
)
SELECT certno, name, coalesce(movies, []) AS movies FROM movieexec LEFT JOIN lists ON producerno = certno
