SELECT movieyear, starname, (sum(count(*)) OVER (PARTITION BY movieyear))::BIGINT AS year_cnt, count(*) AS credit_estimate
FROM starsin
WHERE movieyear IS NOT NULL AND starname IS NOT NULL
GROUP BY movieyear, starname
QUALIFY credit_estimate * 200 >= year_cnt
