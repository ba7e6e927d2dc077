SELECT title, year, producerno, name AS producer FROM movie JOIN movieexec ON certno = producerno
