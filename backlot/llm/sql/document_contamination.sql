WITH texts AS (
    SELECT row_number() OVER () AS doc, doc_id, NULL AS item, text FROM documents
    UNION ALL
    SELECT NULL, NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), worded AS MATERIALIZED (
    SELECT doc, doc_id, item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), windows AS (
    SELECT DISTINCT item, least(len(words), 10) AS size, words[start : start + 9] AS phrase
    FROM worded, unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(start)
    WHERE item IS NOT NULL AND len(words) > 0
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY doc ORDER BY start ROWS BETWEEN CURRENT ROW AND 11 FOLLOWING) AS ahead
    FROM (SELECT doc, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded WHERE doc IS NOT NULL)
), around_longest_word AS MATERIALIZED (
    SELECT doc, item, size, phrase, unnest(generate_series(start - 11, start)) AS start
    FROM places JOIN windows ON word = list_max([{'size': length(term), 'term': term} FOR term IN phrase]).term
), matches AS (
    SELECT doc, item, ahead[1 : size] = phrase AS is_exact, unnest(range(start, start + size)) AS place
    FROM around_longest_word JOIN places USING (doc, start)
    WHERE array_to_string(ahead[1 : size + 2], '  ') || ' ' LIKE array_to_string(phrase, ' % ') || ' %'
), hits AS (
    SELECT doc, count(DISTINCT place) FILTER (is_exact) AS n_hit, count(DISTINCT item) AS n_matching,
        list_sort(list(DISTINCT item) FILTER (is_exact)) AS items
    FROM matches GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_items > 0 AS contaminated,
    coalesce(n_matching, 0) - n_items AS n_near_items
FROM worded LEFT JOIN hits USING (doc)
WHERE doc IS NOT NULL
