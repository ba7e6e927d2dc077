WITH keywords(key_no, keyword) AS (
    VALUES (1, 'uk'), (2, '_'), (3, 'california'), (4, 'ZZZ'), (5, 'new york'), (6, 'texas'), (7, 'chicago')
)
SELECT key_no, keyword, certno, name, address, networth
FROM keywords JOIN movieexec ON contains(lower(address), lower(keyword))
