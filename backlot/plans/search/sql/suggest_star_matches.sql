-- The built-in edit distance counts bytes, so the single edit is spelled out over code points.
WITH typed AS (
    SELECT DISTINCT name, lower(name) AS a FROM starplays_inserts ANTI JOIN moviestar USING (name) WHERE name <> ''
), known AS (
    SELECT name AS star_name, lower(name) AS b FROM moviestar
), close AS MATERIALIZED (
    SELECT * FROM typed JOIN known ON abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
)
SELECT name, star_name, (a <> b)::INT AS distance
FROM close
WHERE list_bool_or([
    left(a, i) = left(b, i)
        AND (substr(a, i + 2) IN (substr(b, i + 2), substr(b, i + 1)) OR substr(a, i + 1) = substr(b, i + 2))
    FOR i IN range(length(a) + 1)
])
