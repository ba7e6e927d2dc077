WITH stars AS (
    SELECT *, (SELECT count(*) FROM starsin WHERE starname = name) AS credit_cnt FROM moviestar
), candidates AS (
    SELECT name, first_value(name) OVER spellings AS keep_name, credit_cnt, birthdate
    FROM stars
    WINDOW spellings AS (
        PARTITION BY regexp_replace(trim(lower(name), ' '), ' +', ' ', 'g') ORDER BY credit_cnt DESC, name
    )
    QUALIFY name <> keep_name
        AND coalesce(birthdate = first_value(birthdate) OVER spellings,
                     nullif(address, '') = first_value(address) OVER spellings)
)
SELECT name, keep_name, credit_cnt FROM candidates
QUALIFY birthdate IS NULL
    OR birthdate = first_value(birthdate IGNORE NULLS) OVER (PARTITION BY keep_name ORDER BY credit_cnt DESC, name)
