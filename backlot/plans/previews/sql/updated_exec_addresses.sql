WITH last_updates AS (
    SELECT DISTINCT ON (certno) * FROM exec_changes WHERE op = 'update' ORDER BY certno, seq DESC
)
SELECT certno, e.name AS old_name,
       CASE WHEN e.name IN (SELECT starname FROM starsin) THEN concat('[', u.address, ']에 배우가 삽니다!')
            ELSE nullif(u.address, '') END AS address
FROM movieexec e JOIN last_updates u USING (certno)
