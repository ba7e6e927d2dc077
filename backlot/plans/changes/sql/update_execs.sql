WITH last_updates AS (
    SELECT DISTINCT ON (certno) certno, nullif(name, '') AS name, nullif(address, '') AS address,
           coalesce(networth, (SELECT max(networth) FROM movieexec)) AS networth
    FROM exec_changes
    WHERE op = 'update'
    ORDER BY certno, seq DESC
), stored AS (
    SELECT *,
           EXISTS (FROM studio WHERE presno = certno) OR EXISTS (FROM movie WHERE producerno = certno) AS has_role,
           EXISTS (FROM starsin WHERE starname = name) AS acts,
           sum(networth) OVER () AS total, count(networth) OVER () AS known
    FROM movieexec
)
SELECT e.certno,
       CASE WHEN u.certno IS NULL OR (has_role AND e.name <> u.name) THEN e.name ELSE u.name END AS name,
       CASE WHEN u.certno IS NULL THEN e.address
            WHEN acts THEN concat('[', u.address, ']에 배우가 삽니다!')
            ELSE u.address END AS address,
       CASE WHEN u.certno IS NULL THEN e.networth ELSE u.networth END AS networth,
       u.certno IS NOT NULL AS updated,
       coalesce(NOT has_role AND u.networth > e.networth AND u.networth * known > total, false) AS promoted
FROM stored e LEFT JOIN last_updates u ON u.certno = e.certno
