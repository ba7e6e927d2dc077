WITH keywords(key_no, keyword) AS (
    VALUES (1, 'uk'), (2, '_'), (3, 'california'), (4, 'ZZZ'), (5, 'new york'), (6, 'texas'), (7, 'chicago')
)
SELECT key_no, keyword, count(certno) AS exec_cnt
FROM keywords LEFT JOIN movieexec ON contains(lower(address), lower(keyword))
GROUP BY key_no, keyword
