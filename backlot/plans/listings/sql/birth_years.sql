SELECT name, year(birthdate)::INT AS birth_year FROM moviestar
