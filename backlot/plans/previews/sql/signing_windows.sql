SELECT title, year,
       CASE WHEN year BETWEEN 1600 AND 9999 THEN make_date(year - 2, 2, 1) END AS earliest,
       CASE WHEN year BETWEEN 1600 AND 9999 THEN make_date(year - 1, 12, 1) END AS latest
FROM movie
