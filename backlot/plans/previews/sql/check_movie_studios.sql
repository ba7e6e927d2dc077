SELECT seq, nullif(studioname, '') AS studioname, if(studioname <> '' AND name IS NULL, 'FK_PARENT', 'OK') AS status
FROM movie_inserts LEFT JOIN studio ON name = studioname
