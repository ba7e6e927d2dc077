SELECT presno, list(name ORDER BY name) AS studios FROM studio WHERE presno IS NOT NULL GROUP BY ALL
