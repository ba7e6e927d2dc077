SELECT title, year, concat(title, '(', year, ')') AS label, concat(year, '년') AS year_text,
       concat(length, '분') AS length_text,
       (SELECT if(count(*) = 0, '정보없음', count(*) || '명')
        FROM starsin WHERE movietitle = title AND movieyear = year) AS cast_text,
       concat(title, '|', year) AS movie_key
FROM movie
