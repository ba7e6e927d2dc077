WITH ticks AS (
    SELECT seq, (generate_subscripts(mv, 1) - 1)::INT AS pos,
           regexp_extract(unnest(mv), '(?s)^(.+)\|([0-9]{1,9})$', ['title', 'year']) AS parts
    FROM movie_forms
)
SELECT seq, pos,
       CASE WHEN coalesce(parts.title, '') = '' THEN 'OTHER'
            WHEN EXISTS (FROM starsin WHERE movietitle = parts.title AND movieyear = try_cast(parts.year AS INT))
                 THEN 'FK_CHILD'
            ELSE 'OK' END AS status
FROM ticks
