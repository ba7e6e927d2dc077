SELECT * FROM movie WHERE upper(title) LIKE '%STAR%'
