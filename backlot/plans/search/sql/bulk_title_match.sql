WITH typed AS (
    SELECT title, year, trim(title, ' ') AS term, count(DISTINCT seq) AS request_cnt
    FROM starplays_inserts
    WHERE title <> '' AND year IS NOT NULL
    GROUP BY ALL
)
SELECT t.title, t.year, t.request_cnt, count(m.title) AS match_cnt,
       CASE WHEN bool_or(m.title = t.term) THEN 'exact' WHEN count(m.title) > 0 THEN 'case' ELSE 'none' END AS match_kind,
       first(m.title ORDER BY m.title <> t.term, m.title) AS matched_title
FROM typed t LEFT JOIN movie m ON m.year = t.year AND upper(m.title) = upper(t.term)
GROUP BY t.title, t.year, t.request_cnt
