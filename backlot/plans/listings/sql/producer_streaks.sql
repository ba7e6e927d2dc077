WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY studioname ORDER BY year, title) - 1 AS pos,
           row_number() OVER (PARTITION BY studioname, producerno ORDER BY year, title) AS producer_pos
    FROM movie
    WHERE studioname IS NOT NULL
)
SELECT studioname, min(pos) AS start_pos, producerno, count(*) AS span
FROM numbered
GROUP BY studioname, producerno, pos - producer_pos
