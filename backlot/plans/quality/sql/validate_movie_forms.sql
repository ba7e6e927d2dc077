WITH verdicts AS (
    SELECT seq,
           unnest(['title', 'year', 'length', 'sname', 'pno']) AS field,
           unnest([
               CASE WHEN nullif(title, '') IS NULL THEN 'NOT_NULL' WHEN length(title) > 100 THEN 'OTHER' END,
               CASE WHEN nullif(year, '') IS NULL THEN 'NOT_NULL'
                    WHEN NOT regexp_full_match(year, '[0-9]{1,9}') THEN 'OTHER'
                    WHEN try_cast(year AS INT) NOT BETWEEN 1900 AND 2025 THEN 'CHECK' END,
               CASE WHEN NOT regexp_full_match(length, '[0-9]{0,9}') THEN 'OTHER'
                    WHEN try_cast(length AS INT) NOT BETWEEN 50 AND 300 THEN 'CHECK' END,
               CASE WHEN length(sname) > 50 THEN 'OTHER'
                    WHEN sname <> '' AND sname NOT IN (SELECT name FROM studio) THEN 'FK_PARENT' END,
               CASE WHEN pno < 1 THEN 'CHECK'
                    WHEN pno IS NOT NULL AND pno NOT IN (SELECT certno FROM movieexec) THEN 'FK_PARENT' END
           ]) AS violation
    FROM movie_forms
    WHERE submit IN ('삽입', '갱신')
)
SELECT * FROM verdicts WHERE violation IS NOT NULL
