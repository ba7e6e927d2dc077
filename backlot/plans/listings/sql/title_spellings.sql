SELECT title, year, lower(title) AS lower_case, upper(title) AS capitals, trim(replace(title, '_', ' '), ' ') AS plain
FROM movie
