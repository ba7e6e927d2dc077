SELECT s.name,
       CASE count(e.certno) WHEN 0 THEN 'NO_DATA_FOUND' WHEN 1 THEN 'OK' ELSE 'TOO_MANY_ROWS' END AS status,
       count(e.certno) AS match_cnt,
       CASE WHEN count(e.certno) = 1 THEN min(e.certno) END AS certno,
       CASE WHEN count(e.certno) = 1 THEN min(e.networth) END AS networth
FROM moviestar s LEFT JOIN movieexec e ON e.name = s.name
GROUP BY s.name
