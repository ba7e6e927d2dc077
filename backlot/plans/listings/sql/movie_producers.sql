SELECT title, year, producerno, name AS producer FROM movie LEFT JOIN movieexec ON certno = producerno
