SELECT * FROM movie
UNION ALL BY NAME
SELECT DISTINCT title, year
FROM starplays_inserts ANTI JOIN movie USING (title, year)
WHERE title <> '' AND year IS NOT NULL AND name <> ''
