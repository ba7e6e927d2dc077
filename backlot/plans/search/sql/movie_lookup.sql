SELECT q.search_id, m.title, m.year, m.length, m.studioname, e.name
FROM saved_searches q
JOIN movie m
  ON m.title LIKE concat('%', q.title, '%')
 AND (q.year IS NULL OR q.year = m.year)
 AND (q.length IS NULL OR q.length = m.length)
 AND (q.producerno IS NULL OR q.producerno = m.producerno)
 AND (nullif(q.studioname, '') IS NULL OR q.studioname = m.studioname)
LEFT JOIN movieexec e ON e.certno = m.producerno
WHERE q.page = 'lookup'
ORDER BY q.search_id, m.title, m.year
