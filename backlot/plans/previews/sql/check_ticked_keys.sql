WITH ticks AS (
    SELECT seq, (generate_subscripts(mv, 1) - 1)::INT AS pos, unnest(mv) AS movie_key FROM movie_forms
)
SELECT *, nullif(regexp_extract(movie_key, '(?s)^(.+)\|([0-9]{1,9})$', 1), '') AS title,
       try_cast(regexp_extract(movie_key, '(?s)^(.+)\|([0-9]{1,9})$', 2) AS INT) AS year,
       if(title IS NULL, 'OTHER', 'OK') AS status
FROM ticks
