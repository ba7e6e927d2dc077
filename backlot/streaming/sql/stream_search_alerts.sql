SELECT q.search_id, m.seq, m.title, m.year
FROM saved_searches q
JOIN movie_inserts m
  ON m.title LIKE concat('%', q.title, '%')
 AND (q.year IS NULL OR q.year = m.year)
 AND (q.length IS NULL OR q.length = m.length)
 AND (q.producerno IS NULL OR q.producerno = m.producerno)
 AND (nullif(q.studioname, '') IS NULL OR q.studioname = m.studioname)
WHERE q.page = 'lookup' AND m.title <> '' AND m.year IS NOT NULL
