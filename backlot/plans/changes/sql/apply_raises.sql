WITH raises AS (
    SELECT DISTINCT seq, certno, amount FROM exec_changes WHERE op = 'raise'
)
SELECT e.certno, e.networth AS old_networth, count(seq) AS raise_cnt,
       CASE WHEN count(seq) = count(amount) THEN e.networth + coalesce(sum(amount), 0) END::DECIMAL(38, 2) AS networth
FROM movieexec e LEFT JOIN raises r ON r.certno = e.certno
GROUP BY e.certno, e.networth
