SELECT * FROM moviestar
ORDER BY birthdate DESC NULLS FIRST, name
