WITH ticks AS (
    SELECT regexp_extract(unnest(mv), '(?s)^(.+)\|([0-9]{1,9})$', ['title', 'year']) AS parts FROM movie_forms
), survivors AS (
    FROM movie m
    WHERE EXISTS (FROM starsin WHERE movietitle = m.title AND movieyear = m.year)
       OR NOT EXISTS (FROM ticks WHERE parts.title = m.title AND try_cast(parts.year AS INT) = m.year)
), forms AS (
    SELECT seq, if(submit = '삽입', 'insert', 'update') AS action, title, try_cast(year AS INT) AS year,
           nullif(sname, '') AS sname, pno,
           CASE WHEN NOT regexp_full_match(f.year, '[0-9]{0,9}') OR NOT regexp_full_match(length, '[0-9]{0,9}')
                     THEN 'OTHER'
                WHEN nullif(title, '') IS NULL OR nullif(f.year, '') IS NULL THEN 'NOT_NULL' END AS fault,
           (coalesce(f.sname, '') <> '' AND f.sname NOT IN (SELECT name FROM studio))
               OR (pno IS NOT NULL AND pno NOT IN (SELECT certno FROM movieexec)) AS dangles,
           EXISTS (FROM survivors m WHERE m.title = f.title AND m.year = try_cast(f.year AS INT)) AS is_stored
    FROM movie_forms f
    WHERE submit IN ('삽입', '갱신')
), needs AS (
    SELECT *,
           (pno IS NULL AND NOT EXISTS (FROM movieexec))
               OR (sname IS NULL
                   AND NOT EXISTS (FROM survivors JOIN studio ON name = studioname)
                   AND NOT EXISTS (FROM forms WHERE action = 'insert' AND fault IS NULL AND NOT dangles
                                                AND NOT is_stored AND sname IS NOT NULL)) AS lacks_default
    FROM forms
), claimed AS (
    SELECT *,
           min(seq) FILTER (action = 'insert' AND fault IS NULL AND NOT dangles AND NOT lacks_default)
               OVER (PARTITION BY title, year) AS inserted_at
    FROM needs
)
SELECT seq, action,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN action = 'insert' AND (is_stored OR inserted_at < seq) THEN 'UNIQUE'
            WHEN action = 'update' AND NOT is_stored AND inserted_at IS NULL THEN 'NOT_FOUND'
            WHEN dangles THEN 'FK_PARENT'
            WHEN action = 'insert' AND lacks_default THEN 'NO_DATA_FOUND'
            ELSE 'OK' END AS status
FROM claimed
