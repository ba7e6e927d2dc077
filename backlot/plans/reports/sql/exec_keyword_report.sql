WITH keywords(key_no, keyword) AS (
    VALUES (1, 'uk'), (2, '_'), (3, 'california'), (4, 'ZZZ'), (5, 'new york'), (6, 'texas'), (7, 'chicago')
), matches AS (
    SELECT *, (networth::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM keywords LEFT JOIN movieexec ON contains(lower(address), lower(keyword))
), totals AS (
    SELECT *, sum(cents) OVER same_keyword AS total, count(cents) OVER same_keyword AS known
    FROM matches
    WINDOW same_keyword AS (PARTITION BY key_no)
), averaged AS (
    SELECT *, sign(total) * ((2 * abs(total) + known) // (2 * known)) AS mean FROM totals
)
SELECT key_no, keyword,
       format('{}{:,}.{:02d}', if(mean < 0, '-', ''), abs(mean)::BIGINT // 100, abs(mean)::BIGINT % 100) AS avg_text,
       CASE WHEN certno IS NOT NULL THEN row_number() OVER (PARTITION BY key_no ORDER BY certno) END AS n,
       name, address,
       format('{}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents)::BIGINT // 100, abs(cents)::BIGINT % 100)
           AS networth_text
FROM averaged
ORDER BY key_no, n
