WITH referrers AS (
    SELECT 'starsin_movie' AS reference, movietitle AS value, movieyear AS year FROM starsin WHERE movieyear IS NOT NULL
    UNION ALL SELECT 'starsin_star', starname, NULL FROM starsin
    UNION ALL SELECT 'movie_studio', studioname, NULL FROM movie
    UNION ALL SELECT 'movie_producer', producerno::VARCHAR, NULL FROM movie
    UNION ALL SELECT 'studio_president', presno::VARCHAR, NULL FROM studio
), parents AS (
    SELECT 'starsin_movie' AS reference, title AS value, year FROM movie
    UNION ALL SELECT 'starsin_star', name, NULL FROM moviestar
    UNION ALL SELECT 'movie_studio', name, NULL FROM studio
    UNION ALL SELECT unnest(['movie_producer', 'studio_president']), certno::VARCHAR, NULL FROM movieexec
), counted AS (
    SELECT reference, value, year, count(*) AS row_cnt FROM referrers WHERE value IS NOT NULL GROUP BY ALL
), matched AS (
    SELECT c.reference, c.value, c.year, c.row_cnt, count(*) FILTER (p.value = c.value) = 0 AS is_broken,
        CASE
            WHEN is_broken AND count(p.value) = 1 THEN max(p.value)
            WHEN NOT is_broken OR c.reference LIKE 'starsin%' THEN c.value
        END AS new_value
    FROM counted c LEFT JOIN parents p
        ON p.reference = c.reference AND p.year IS NOT DISTINCT FROM c.year
        AND upper(trim(p.value, ' ')) = upper(trim(c.value, ' '))
    GROUP BY c.reference, c.value, c.year, c.row_cnt
)
SELECT reference, value AS old_value, year,
    CASE WHEN new_value IS NULL THEN 'clear' WHEN new_value = value THEN 'create' ELSE 'relink' END AS action,
    new_value, row_cnt,
    if(new_value IS NULL, NULL, sum(row_cnt) OVER (PARTITION BY reference, new_value, year))::BIGINT AS final_cnt
FROM matched
QUALIFY is_broken
