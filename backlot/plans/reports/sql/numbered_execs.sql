SELECT row_number() OVER (ORDER BY name NULLS LAST, certno) AS ordinal, certno, name, address FROM movieexec
