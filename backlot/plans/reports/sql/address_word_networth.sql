WITH words AS (
    SELECT DISTINCT certno, networth, lower(unnest(regexp_extract_all(address, '\p{L}+'))) AS word FROM movieexec
), totals AS (
    SELECT word, count(*) AS exec_cnt, (sum(networth) * 100)::HUGEINT AS total, count(networth) AS known,
           max(networth) AS max_networth,
           first(certno ORDER BY networth DESC, certno) FILTER (networth IS NOT NULL) AS richest_certno
    FROM words
    GROUP BY word
)
SELECT word, exec_cnt,
       ((sign(total) * ((2 * abs(total) + known) // (2 * known)))::DECIMAL(20, 0) * 0.01)::DECIMAL(18, 2) AS avg_networth,
       max_networth, richest_certno
FROM totals
