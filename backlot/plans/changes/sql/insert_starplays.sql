WITH requests AS (
    SELECT DISTINCT seq, nullif(title, '') AS title, year, nullif(name, '') AS name FROM starplays_inserts
), looked_up AS (
    SELECT *,
           EXISTS (FROM movie m WHERE m.title = r.title AND m.year = r.year) AS has_movie,
           EXISTS (FROM moviestar s WHERE s.name = r.name) AS has_star,
           (SELECT count(*) FROM starsin WHERE movietitle = title AND movieyear = year) AS old_cast
    FROM requests r
), judged AS (
    SELECT *,
           CASE WHEN title IS NULL OR year IS NULL OR name IS NULL THEN 'NOT_NULL'
                WHEN has_movie THEN 'OK'
                WHEN EXISTS (FROM movie JOIN movieexec ON certno = producerno)
                     AND EXISTS (FROM movie JOIN studio s ON s.name = studioname) THEN 'OK'
                ELSE 'NO_DATA_FOUND' END AS status
    FROM looked_up
)
SELECT seq, status, title, year, name,
       status = 'OK' AND NOT has_movie AND seq = min(seq) OVER (PARTITION BY status, title, year) AS new_movie,
       status = 'OK' AND NOT has_star AND seq = min(seq) OVER (PARTITION BY status, name) AS new_star,
       CASE WHEN status = 'OK' THEN old_cast + count(*) OVER (PARTITION BY status, title, year) END AS cast_cnt
FROM judged
