SELECT seq, birthdate, (SELECT count(*) FROM moviestar y WHERE y.birthdate > i.birthdate) AS younger_cnt
FROM star_inserts i
