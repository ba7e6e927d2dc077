WITH lists AS (
    SELECT s.name AS studioname,
           coalesce((SELECT list(concat(title, '(', year, ')') ORDER BY year, title)
                     FROM movie m WHERE m.studioname = s.name), ['없음']) AS movies,
           coalesce((SELECT list(DISTINCT e.name ORDER BY e.name) FROM movie m JOIN movieexec e ON certno = producerno
                     WHERE m.studioname = s.name AND e.name IS NOT NULL), ['없음']) AS producers
    FROM studio s
), lines AS (
    SELECT studioname, len(movies) AS m, len(producers) AS p, greatest(m, p) AS max_rows, unnest(range(max_rows)) AS pos,
           unnest(movies) AS movie, unnest(producers) AS producer, movies[1] AS only_movie, producers[1] AS only_producer
    FROM lists
)
SELECT studioname, pos::INT AS pos, max_rows::INT AS max_rows,
       if(m = 1, only_movie, coalesce(movie, '')) AS movie,
       CASE WHEN m = 1 THEN if(pos = 0, max_rows, NULL) WHEN pos < m THEN 1 WHEN pos = m THEN max_rows - m END::INT
           AS movie_span,
       if(p = 1, only_producer, coalesce(producer, '')) AS producer,
       CASE WHEN p = 1 THEN if(pos = 0, max_rows, NULL) WHEN pos < p THEN 1 WHEN pos = p THEN max_rows - p END::INT
           AS producer_span
FROM lines
ORDER BY studioname, pos
