WITH last_updates AS (
    SELECT DISTINCT ON (certno) * FROM exec_changes WHERE op = 'update' ORDER BY certno, seq DESC
)
SELECT certno, e.networth AS old_networth, coalesce(u.networth, (SELECT max(networth) FROM movieexec)) AS networth
FROM movieexec e JOIN last_updates u USING (certno)
