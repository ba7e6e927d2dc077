WITH searches AS (
    SELECT search_id, nullif(trim(title, ' '), '') AS term, coalesce(use_like, false) AS use_like,
           coalesce(case_sensitive, false) AS case_sensitive, length_min, length_max, birth_year,
           nullif(gender, '') AS gender
    FROM saved_searches
    WHERE page = 'search'
), cast_matches AS (
    SELECT DISTINCT search_id, movietitle, movieyear
    FROM searches q
    JOIN moviestar a ON year(a.birthdate) > q.birth_year AND (q.gender IS NULL OR trim(a.gender, ' ') = q.gender)
    JOIN starsin ON starname = a.name
)
SELECT q.search_id, m.title, m.year, m.length, e.name AS producer, m.studioname, s.address,
       CASE WHEN term IS NULL OR NOT use_like THEN m.title
            WHEN case_sensitive THEN regexp_replace(m.title, regexp_escape(term), '<b>\0</b>')
            ELSE regexp_replace(m.title, regexp_escape(term), '<b>\0</b>', 'gi') END AS title_marked
FROM movie m
JOIN studio s ON s.name = m.studioname
JOIN movieexec e ON e.certno = s.presno
JOIN searches q
  ON CASE WHEN term IS NULL THEN true
          WHEN use_like AND case_sensitive THEN contains(m.title, term)
          WHEN use_like THEN contains(upper(m.title), upper(term))
          WHEN case_sensitive THEN m.title = term
          ELSE upper(m.title) = upper(term) END
LEFT JOIN cast_matches c ON c.search_id = q.search_id AND c.movietitle = m.title AND c.movieyear = m.year
WHERE (length_min IS NULL OR m.length >= length_min)
  AND (length_max IS NULL OR m.length <= length_max)
  AND (birth_year IS NULL OR c.search_id IS NOT NULL)
ORDER BY q.search_id, m.title, m.year
