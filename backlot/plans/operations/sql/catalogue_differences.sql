WITH mirror_studio AS (
    SELECT name, address, presno FROM mirror_studio_star WHERE is_studio
), mirror_moviestar AS (
    SELECT name, address, gender, birthdate FROM mirror_studio_star WHERE NOT is_studio
), ours AS (
    SELECT 'movie' AS table_name, title, year, NULL::TEXT AS name, NULL::BIGINT AS certno, 1::BIGINT AS cnt,
           MAP {'incolor': incolor, 'length': length::TEXT, 'producerno': producerno::TEXT,
                'studioname': studioname} AS v
    FROM movie
    UNION ALL
    SELECT 'movieexec', NULL, NULL, NULL, certno, 1, MAP {'address': address, 'name': name, 'networth': networth::TEXT}
    FROM movieexec
    UNION ALL
    SELECT 'studio', NULL, NULL, name, NULL, 1, MAP {'address': address, 'presno': presno::TEXT} FROM studio
    UNION ALL
    SELECT 'moviestar', NULL, NULL, name, NULL, 1,
           MAP {'address': address, 'birthdate': birthdate::TEXT, 'gender': gender}
    FROM moviestar
    UNION ALL
    SELECT 'starsin', movietitle, movieyear, starname, NULL, count(*), NULL FROM starsin GROUP BY ALL
), theirs AS (
    SELECT 'movie' AS table_name, title, year, NULL::TEXT AS name, NULL::BIGINT AS certno, 1::BIGINT AS cnt,
           MAP {'incolor': incolor, 'length': length::TEXT, 'producerno': producerno::TEXT,
                'studioname': studioname} AS v
    FROM mirror_movie
    UNION ALL
    SELECT 'movieexec', NULL, NULL, NULL, certno, 1, MAP {'address': address, 'name': name, 'networth': networth::TEXT}
    FROM mirror_movieexec
    UNION ALL
    SELECT 'studio', NULL, NULL, name, NULL, 1, MAP {'address': address, 'presno': presno::TEXT} FROM mirror_studio
    UNION ALL
    SELECT 'moviestar', NULL, NULL, name, NULL, 1,
           MAP {'address': address, 'birthdate': birthdate::TEXT, 'gender': gender}
    FROM mirror_moviestar
    UNION ALL
    SELECT 'starsin', movietitle, movieyear, starname, NULL, count(*), NULL FROM mirror_starsin GROUP BY ALL
), records AS (
    SELECT table_name, title, year, name, certno,
           coalesce(max(cnt) FILTER (is_ours), 0) AS catalogue_cnt, any_value(v) FILTER (is_ours) AS a,
           coalesce(max(cnt) FILTER (NOT is_ours), 0) AS mirror_cnt, any_value(v) FILTER (NOT is_ours) AS b
    FROM (SELECT *, true AS is_ours FROM ours UNION ALL SELECT *, false FROM theirs)
    GROUP BY ALL
), compared AS (
    SELECT *, [
        {column_name: c, catalogue_value: a[c], mirror_value: b[c]}
        FOR c IN coalesce(map_keys(a), []) IF mirror_cnt > 0 AND a[c] IS DISTINCT FROM b[c]
    ] AS changes
    FROM records
)
SELECT table_name, title, year, name, certno,
       CASE WHEN mirror_cnt = 0 THEN 'only_catalogue' WHEN catalogue_cnt = 0 THEN 'only_mirror'
            WHEN catalogue_cnt <> mirror_cnt THEN 'copies' ELSE 'changed' END AS kind,
       catalogue_cnt, mirror_cnt, changes
FROM compared WHERE catalogue_cnt <> mirror_cnt OR len(changes) > 0
