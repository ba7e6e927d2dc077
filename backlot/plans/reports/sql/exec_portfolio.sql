WITH lists AS (
    SELECT row_number() OVER (ORDER BY e.name NULLS LAST, e.certno) AS ordinal, e.certno, e.name, e.address,
           coalesce((SELECT list(s.name ORDER BY s.name) FROM studio s WHERE s.presno = e.certno), []) AS studio,
           coalesce((SELECT list(concat(title, '(', year, ')') ORDER BY year, title)
                     FROM movie WHERE producerno = e.certno), []) AS produced,
           coalesce((SELECT list(concat(movietitle, '(', movieyear, ')')
                                 ORDER BY movieyear NULLS LAST, movietitle NULLS LAST)
                     FROM starsin WHERE starname = e.name), []) AS starred
    FROM movieexec e
), sized AS (
    SELECT *, greatest(1, len(studio), len(produced), len(starred)) AS max_rows FROM lists
), by_kind AS (
    SELECT certno, max_rows, unnest([1, 2, 3]) AS kind, unnest([studio, produced, starred]) AS entries FROM sized
), padded AS (
    SELECT certno, kind, len(entries) AS size, entries[1] AS head,
           unnest(range(max_rows)) AS pos, unnest(entries) AS entry
    FROM by_kind
), cells AS (
    SELECT certno, kind, pos, CASE size WHEN 0 THEN '없음' WHEN 1 THEN head ELSE coalesce(entry, '') END AS shown
    FROM padded
), runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY certno, kind, shown ORDER BY pos) AS run FROM cells
), spans AS (
    SELECT *, CASE WHEN pos = min(pos) OVER same_run THEN count(*) OVER same_run END::INT AS span
    FROM runs
    WINDOW same_run AS (PARTITION BY certno, kind, shown, run)
)
SELECT ordinal, certno, name, address, pos::INT AS pos, max_rows::INT AS max_rows,
       max(shown) FILTER (kind = 1) AS studio, max(span) FILTER (kind = 1) AS studio_span,
       max(shown) FILTER (kind = 2) AS produced, max(span) FILTER (kind = 2) AS produced_span,
       max(shown) FILTER (kind = 3) AS starred, max(span) FILTER (kind = 3) AS starred_span
FROM spans JOIN (SELECT ordinal, certno, name, address, max_rows FROM sized) USING (certno)
GROUP BY ALL
ORDER BY ordinal, pos
