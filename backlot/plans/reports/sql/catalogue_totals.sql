WITH e AS (
    SELECT count(*) AS exec_cnt, count(networth) AS known, sum(networth) AS total, max(networth) AS highest,
           (sum(networth) * 100)::HUGEINT AS cents
    FROM movieexec
)
SELECT exec_cnt, known AS networth_cnt, total AS networth_sum, highest AS networth_max,
       ((sign(cents) * ((2 * abs(cents) + known) // (2 * known)))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS networth_avg,
       (SELECT count(*) FROM movie) AS movie_cnt,
       (SELECT count(length) FROM movie) AS length_cnt,
       (SELECT round(avg(length))::INT FROM movie) AS length_avg
FROM e
