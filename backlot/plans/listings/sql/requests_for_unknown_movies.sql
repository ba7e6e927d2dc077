SELECT seq, title, year, name FROM starplays_inserts ANTI JOIN movie USING (title, year)
