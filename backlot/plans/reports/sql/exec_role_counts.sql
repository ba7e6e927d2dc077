WITH counts AS (
    SELECT certno, name,
           (SELECT count(*) FROM studio WHERE presno = certno) AS studio_cnt,
           (SELECT count(*) FROM movie WHERE producerno = certno) AS movie_cnt,
           (SELECT count(*) FROM starsin WHERE starname = name) AS credit_cnt
    FROM movieexec
)
SELECT certno, name, studio_cnt, movie_cnt, studio_cnt + movie_cnt AS role_cnt,
       studio_cnt + movie_cnt > 0 AS protected, credit_cnt
FROM counts
