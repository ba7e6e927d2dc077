SELECT DISTINCT m.seq AS movie_seq, c.seq AS cast_seq, title, year, c.name,
       (epoch_us(c.submitted_at) - epoch_us(m.submitted_at)) // 1000000 AS delay_seconds
FROM movie_inserts m JOIN starplays_inserts c USING (title, year)
WHERE title <> '' AND c.submitted_at BETWEEN m.submitted_at AND m.submitted_at + INTERVAL 168 HOURS
