WITH roles AS (
    SELECT DISTINCT title, year, name, year::BIGINT - year(birthdate) AS age,
           CASE WHEN lower(trim(gender, ' ')) IN ('male', 'm') THEN 'male'
                WHEN lower(trim(gender, ' ')) IN ('female', 'f') THEN 'female'
                ELSE 'unknown' END AS gender
    FROM starsin JOIN movie ON title = movietitle AND year = movieyear JOIN moviestar ON name = starname
)
SELECT year, gender, count(*) AS credit_cnt, count(DISTINCT name) AS star_cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS credit_share,
       avg(age) AS avg_age, median(age)::DOUBLE AS median_age
FROM roles
GROUP BY year, gender
