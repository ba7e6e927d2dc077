SELECT seq, nullif(name, '') AS name,
       CASE WHEN coalesce(name, '') = '' THEN 'NOT_NULL'
            WHEN name IN (SELECT name FROM moviestar) OR seq > min(seq) OVER (PARTITION BY name) THEN 'UNIQUE'
            ELSE 'OK' END AS status
FROM star_inserts
