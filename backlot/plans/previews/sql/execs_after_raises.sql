WITH images AS (
    SELECT *, NULL AS seq FROM movieexec
    UNION ALL
    SELECT certno, nullif(name, ''), nullif(address, ''), networth, seq
    FROM exec_changes SEMI JOIN movieexec USING (certno)
    WHERE op = 'update'
), raises AS (
    SELECT DISTINCT seq, certno, amount FROM exec_changes WHERE op = 'raise'
)
SELECT e.certno, e.name, e.address,
       CASE WHEN count(r.seq) = count(amount) THEN e.networth + coalesce(sum(amount), 0) END AS networth
FROM (SELECT DISTINCT ON (certno) * FROM images ORDER BY certno, seq DESC NULLS LAST) e
LEFT JOIN raises r ON r.certno = e.certno AND (e.seq IS NULL OR r.seq > e.seq)
GROUP BY e.certno, e.name, e.address, e.networth
