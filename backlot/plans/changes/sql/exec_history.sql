WITH images AS (
    SELECT certno, NULL AS seq, name, address, networth FROM movieexec
    UNION
    SELECT certno, seq, nullif(name, ''), nullif(address, ''), networth
    FROM exec_changes
    WHERE op = 'update' AND certno IN (SELECT certno FROM movieexec)
), versions AS (
    FROM images
    WINDOW career AS (PARTITION BY certno ORDER BY seq NULLS FIRST)
    QUALIFY seq IS NULL
         OR name IS DISTINCT FROM lag(name) OVER career
         OR address IS DISTINCT FROM lag(address) OVER career
         OR networth IS DISTINCT FROM lag(networth) OVER career
)
SELECT certno, (row_number() OVER history)::INT AS version, name, address, networth,
       seq AS from_seq, lead(seq) OVER history AS to_seq
FROM versions
WINDOW history AS (PARTITION BY certno ORDER BY seq NULLS FIRST)
