WITH cells AS (
    SELECT 'movie' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM movie) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'movieexec', * FROM (SELECT COLUMNS(*)::VARCHAR FROM movieexec) UNPIVOT INCLUDE NULLS (cell FOR c IN (*))
    UNION ALL
    SELECT 'studio', * FROM (SELECT COLUMNS(*)::VARCHAR FROM studio) UNPIVOT INCLUDE NULLS (cell FOR c IN (*))
    UNION ALL
    SELECT 'moviestar', * FROM (SELECT COLUMNS(*)::VARCHAR FROM moviestar) UNPIVOT INCLUDE NULLS (cell FOR c IN (*))
    UNION ALL
    SELECT 'starsin', * FROM (SELECT COLUMNS(*)::VARCHAR FROM starsin) UNPIVOT INCLUDE NULLS (cell FOR c IN (*))
)
SELECT d.table_name, d.column_name, count(c.column_name) AS row_cnt, count(c.column_name) - count(cell) AS null_cnt,
       count(DISTINCT cell) AS distinct_cnt
FROM information_schema.columns d LEFT JOIN cells c ON c.table_name = d.table_name AND c.column_name = d.column_name
WHERE d.table_name IN ('movie', 'movieexec', 'studio', 'moviestar', 'starsin')
GROUP BY ALL
