WITH stars AS (
    SELECT name, regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') AS norm_name,
           (SELECT count(*) FROM starsin WHERE starname = name) AS credit_cnt
    FROM moviestar
)
SELECT *, count(*) OVER (PARTITION BY norm_name) AS group_size,
       first_value(name) OVER (PARTITION BY norm_name ORDER BY credit_cnt DESC, name) AS keep_name
FROM stars
QUALIFY group_size > 1
