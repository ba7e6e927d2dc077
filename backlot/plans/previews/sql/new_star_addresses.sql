SELECT seq, name, coalesce(nullif(address, ''), '부산시-2025-12-01 00:00:00.000000') AS address
FROM star_inserts ANTI JOIN moviestar USING (name)
WHERE name <> ''
QUALIFY seq = min(seq) OVER (PARTITION BY name)
