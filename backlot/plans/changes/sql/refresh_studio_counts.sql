WITH last_forms AS (
    SELECT DISTINCT ON (title, try_cast(year AS INT)) title, try_cast(year AS INT) AS number, seq, nullif(sname, '') AS sname
    FROM movie_forms
    WHERE submit = '갱신' AND title <> '' AND regexp_full_match(year, '[0-9]{1,9}')
      AND regexp_full_match(coalesce(length, ''), '[0-9]{0,9}')
      AND (coalesce(sname, '') = '' OR sname IN (SELECT name FROM studio))
      AND (pno IS NULL OR pno IN (SELECT certno FROM movieexec))
    ORDER BY seq DESC
), owners AS (
    SELECT m.studioname AS earlier, if(f.seq IS NULL, m.studioname, f.sname) AS later
    FROM movie m LEFT JOIN last_forms f ON f.title = m.title AND f.number = m.year
), counts AS (
    SELECT name,
           (SELECT count(*) FROM owners WHERE earlier = name) AS old_cnt,
           (SELECT count(*) FROM owners WHERE later = name AND earlier IS DISTINCT FROM later) AS moved_in,
           (SELECT count(*) FROM owners WHERE earlier = name AND earlier IS DISTINCT FROM later) AS moved_out,
           (SELECT count(*) FROM owners WHERE later = name) AS new_cnt
    FROM studio
)
SELECT * FROM counts WHERE old_cnt > 0 OR new_cnt > 0
