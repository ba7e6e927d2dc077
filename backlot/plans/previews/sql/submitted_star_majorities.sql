SELECT seq, y.gender AS majority_gender, count(y.name) AS majority_cnt
FROM star_inserts i LEFT JOIN moviestar y ON y.birthdate > i.birthdate
GROUP BY seq, y.gender
QUALIFY majority_cnt = max(majority_cnt) OVER (PARTITION BY seq)
