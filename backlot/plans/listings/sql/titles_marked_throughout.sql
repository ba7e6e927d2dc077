SELECT title, year, regexp_replace(title, 'the', '<b>\0</b>', 'gi') AS title_marked FROM movie
