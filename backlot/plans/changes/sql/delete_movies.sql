WITH ticks AS (
    SELECT seq, (generate_subscripts(mv, 1) - 1)::INT AS pos,
           regexp_extract(unnest(mv), '(?s)^(.+)\|([0-9]{1,9})$', ['title', 'year']) AS parts
    FROM movie_forms
), keys AS (
    SELECT seq, pos, nullif(parts.title, '') AS title, try_cast(parts.year AS INT) AS year FROM ticks
)
SELECT *,
       CASE WHEN title IS NULL THEN 'OTHER'
            WHEN NOT EXISTS (FROM movie m WHERE m.title = k.title AND m.year = k.year) THEN 'NOT_FOUND'
            WHEN EXISTS (FROM starsin WHERE movietitle = title AND movieyear = year) THEN 'FK_CHILD'
            WHEN row_number() OVER (PARTITION BY title, year ORDER BY seq, pos) > 1 THEN 'NOT_FOUND'
            ELSE 'OK' END AS status
FROM keys k
