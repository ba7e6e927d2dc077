WITH young AS (
    SELECT name FROM moviestar WHERE birthdate >= DATE '1981-01-01' AND trim(gender, ' ') = 'female'
)
SELECT * FROM movie SEMI JOIN (FROM starsin JOIN young ON name = starname) ON movietitle = title AND movieyear = year
