WITH ticks AS (
    SELECT regexp_extract(unnest(mv), '(?s)^(.+)\|([0-9]{1,9})$', ['title', 'year']) AS parts FROM movie_forms
)
SELECT * FROM movie m
WHERE EXISTS (FROM starsin WHERE movietitle = m.title AND movieyear = m.year)
   OR NOT EXISTS (FROM ticks WHERE parts.title = m.title AND try_cast(parts.year AS INT) = m.year)
