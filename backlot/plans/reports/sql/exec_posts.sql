WITH counts AS (
    SELECT certno, name,
           (SELECT count(*) FROM studio WHERE presno = certno) AS studio_cnt,
           (SELECT count(*) FROM movie WHERE producerno = certno) AS movie_cnt
    FROM movieexec
)
SELECT *, studio_cnt + movie_cnt AS role_cnt FROM counts
