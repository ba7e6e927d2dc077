WITH tallies AS (
    SELECT d.birthdate, y.gender, count(*) AS cnt
    FROM (SELECT DISTINCT birthdate FROM moviestar) d JOIN moviestar y ON y.birthdate > d.birthdate
    GROUP BY ALL
), majorities AS (
    SELECT *, sum(cnt) OVER (PARTITION BY birthdate) AS younger_cnt
    FROM tallies
    QUALIFY cnt = max(cnt) OVER (PARTITION BY birthdate)
)
SELECT s.name, coalesce(younger_cnt, 0)::BIGINT AS younger_cnt, m.gender AS majority_gender,
       coalesce(cnt, 0) AS majority_cnt
FROM moviestar s LEFT JOIN majorities m USING (birthdate)
