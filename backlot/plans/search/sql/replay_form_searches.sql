WITH searches AS (
    SELECT seq, concat('%', title, '%') AS pattern, try_cast(year AS INT) AS year, try_cast(length AS INT) AS length,
           pno, nullif(sname, '') AS sname,
           regexp_full_match(coalesce(year, ''), '[0-9]{0,9}')
               AND regexp_full_match(coalesce(length, ''), '[0-9]{0,9}') AS is_well_formed
    FROM movie_forms
    WHERE submit = '검색'
)
SELECT seq, if(is_well_formed, 'OK', 'OTHER') AS status,
       CASE WHEN is_well_formed THEN (
           SELECT count(*) FROM movie m
           WHERE m.title LIKE q.pattern
             AND (q.year IS NULL OR q.year = m.year)
             AND (q.length IS NULL OR q.length = m.length)
             AND (q.pno IS NULL OR q.pno = m.producerno)
             AND (q.sname IS NULL OR q.sname = m.studioname)
       ) END AS hit_cnt
FROM searches q
