SELECT * FROM starsin
