SELECT seq, nullif(title, '') AS title, year, if(title <> '' AND year IS NOT NULL, 'OK', 'NOT_NULL') AS status
FROM movie_inserts
