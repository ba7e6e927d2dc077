SELECT seq, year, length, if(year NOT BETWEEN 1900 AND 2025 OR length NOT BETWEEN 50 AND 300, 'CHECK', 'OK') AS status
FROM movie_inserts
