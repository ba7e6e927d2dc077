SELECT count(length) AS known, sum(length)::BIGINT AS total, avg(length) AS average, max(length) AS longest FROM movie
