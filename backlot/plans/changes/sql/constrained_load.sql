WITH checked AS (
    SELECT seq, name, extra, nullif(new_name, '') AS new_name,
           CASE WHEN length(name) > 100 OR length(address) > 200 OR age NOT BETWEEN -999 AND 999 THEN 'OTHER'
                WHEN nullif(name, '') IS NULL OR age IS NULL THEN 'NOT_NULL'
                WHEN age <= 10 OR age >= 110 THEN 'CHECK' END AS fault
    FROM load_requests
), parents AS (
    SELECT name, min(seq) AS seq FROM checked WHERE fault IS NULL GROUP BY name
)
SELECT r.seq,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN own.seq < r.seq THEN 'UNIQUE'
            WHEN extra = 'delete_parent' THEN 'FK_CHILD'
            WHEN extra = 'update_child' AND new_name IS NOT NULL AND target.seq IS NULL THEN 'FK_PARENT'
            ELSE 'OK' END AS status,
       own.seq IS NOT DISTINCT FROM r.seq AS loaded
FROM checked r
LEFT JOIN parents own ON own.name = r.name
LEFT JOIN parents target ON target.name = r.new_name AND target.seq <= r.seq
