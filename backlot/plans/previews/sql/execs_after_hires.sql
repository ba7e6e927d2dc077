SELECT *, NULL::TIMESTAMP AS created_date FROM movieexec
UNION ALL
SELECT (SELECT coalesce(max(certno), 0) FROM movieexec) + row_number() OVER (ORDER BY seq),
       nullif(name, ''), nullif(address, ''), networth, TIMESTAMP '2025-12-01 00:00:00'
FROM (SELECT DISTINCT seq, name, address, networth FROM exec_changes WHERE op = 'hire')
