WITH keywords(key_no, keyword) AS (
    VALUES (1, 'uk'), (2, '_'), (3, 'california'), (4, 'ZZZ'), (5, 'new york'), (6, 'texas'), (7, 'chicago')
), totals AS (
    SELECT key_no, keyword, (sum(networth) * 100)::HUGEINT AS total, count(networth) AS known
    FROM keywords LEFT JOIN movieexec ON contains(lower(address), lower(keyword))
    GROUP BY ALL
)
SELECT key_no, keyword,
       ((sign(total) * ((2 * abs(total) + known) // (2 * known)))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS avg_networth
FROM totals
