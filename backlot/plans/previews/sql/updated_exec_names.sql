WITH last_updates AS (
    SELECT DISTINCT ON (certno) * FROM exec_changes WHERE op = 'update' ORDER BY certno, seq DESC
)
SELECT certno, e.name AS old_name, nullif(u.name, '') AS sent_name,
       CASE WHEN e.name <> sent_name AND certno IN (SELECT presno FROM studio UNION SELECT producerno FROM movie)
            THEN e.name ELSE sent_name END AS name
FROM movieexec e JOIN last_updates u USING (certno)
