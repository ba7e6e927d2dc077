SELECT title, year, regexp_replace(title, 'Star', '<b>\0</b>') AS title_marked FROM movie
