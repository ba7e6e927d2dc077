WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS text, length(coalesce(text, '')) AS n,
        [('0x' || substr(sha256(concat('1:', doc_id)), 8 * i + 1, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        CASE
            WHEN n = 0 OR regexp_matches(text, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
), marked AS (
    SELECT *, '<P>' || substr(text, 1, low) AS prefix, '<M>' || substr(text, low + 1, high - low) AS middle,
        '<S>' || substr(text, high + 1) AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, low) AS prefix_chars, if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(
        CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle ELSE text END
    ) AS output_sha256,
    sha256(text) AS restored_sha256
FROM marked
