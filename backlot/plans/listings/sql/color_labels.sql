SELECT title, year, CASE incolor WHEN 't' THEN 'colour' WHEN 'f' THEN 'black and white' ELSE '정보없음' END AS color
FROM movie
