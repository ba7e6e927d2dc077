WITH last_updates AS (
    SELECT DISTINCT ON (certno) * FROM exec_changes WHERE op = 'update' ORDER BY certno, seq DESC
)
SELECT certno, nullif(name, '') AS name, nullif(address, '') AS address, networth, seq
FROM last_updates SEMI JOIN movieexec USING (certno)
UNION ALL
SELECT *, NULL FROM movieexec ANTI JOIN last_updates USING (certno)
