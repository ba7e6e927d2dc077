SELECT seq, (SELECT coalesce(max(certno), 0) FROM movieexec) + row_number() OVER (ORDER BY seq) AS certno,
       nullif(name, '') AS name, networth, TIMESTAMP '2025-12-01 00:00:00' AS created_date
FROM (SELECT DISTINCT seq, name, networth FROM exec_changes WHERE op = 'hire')
