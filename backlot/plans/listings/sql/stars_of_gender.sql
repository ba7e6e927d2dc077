SELECT * FROM moviestar WHERE upper(gender) = 'FEMALE'
