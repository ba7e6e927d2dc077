WITH direct AS (
    SELECT 'movie' AS table_name, movietitle || '|' || movieyear AS record_key, movieyear < 1980 AS is_old FROM starsin
    UNION ALL SELECT 'moviestar', starname, coalesce(movieyear < 1980, false) FROM starsin
    UNION ALL SELECT 'studio', studioname, year < 1980 FROM movie
    UNION ALL SELECT 'movieexec', producerno::VARCHAR, year < 1980 FROM movie
), studio_sides AS (
    SELECT DISTINCT name, presno, coalesce(year < 1980, false) AS is_old
    FROM studio LEFT JOIN movie ON studioname = name
), referrers AS (
    FROM direct UNION ALL SELECT 'movieexec', presno::VARCHAR, is_old FROM studio_sides
), records AS (
    SELECT 'movie' AS table_name, title || '|' || year AS record_key, year < 1980 AS moves FROM movie
    UNION ALL SELECT 'moviestar', name, false FROM moviestar
    UNION ALL SELECT 'studio', name, false FROM studio
    UNION ALL SELECT 'movieexec', certno::VARCHAR, false FROM movieexec
)
SELECT table_name, record_key,
    CASE WHEN moves OR bool_and(is_old) THEN 'archive' WHEN bool_or(is_old) THEN 'both' ELSE 'live' END AS side,
    count(*) FILTER (is_old) AS archive_refs, count(*) FILTER (NOT is_old) AS live_refs
FROM records LEFT JOIN referrers USING (table_name, record_key)
GROUP BY table_name, record_key, moves
