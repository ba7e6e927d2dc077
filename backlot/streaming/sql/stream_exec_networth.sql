WITH changes AS (
    SELECT *, max(seq) FILTER (op = 'update') OVER (PARTITION BY certno) AS set_at
    FROM (SELECT DISTINCT seq, certno, op, networth, amount FROM exec_changes WHERE op IN ('update', 'raise'))
), terms AS (
    SELECT certno, coalesce(networth, (SELECT max(networth) FROM movieexec)) AS term FROM changes WHERE seq = set_at
    UNION ALL
    SELECT certno, amount FROM changes WHERE op = 'raise' AND (set_at IS NULL OR seq > set_at)
    UNION ALL
    SELECT certno, networth FROM movieexec ANTI JOIN (FROM changes WHERE op = 'update') USING (certno)
), balances AS (
    SELECT certno, CASE WHEN count(term) = count(*) THEN sum(term) END AS balance FROM terms GROUP BY certno
)
SELECT certno, balance AS networth, count(*) FILTER (op = 'update') AS update_cnt,
       count(*) FILTER (op = 'raise') AS raise_cnt, max(seq) AS last_seq
FROM changes JOIN balances USING (certno)
WHERE certno IN (SELECT certno FROM movieexec)
GROUP BY certno, balance
