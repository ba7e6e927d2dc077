SELECT s.name, s.address, if(certno IS NULL, 'Unknown', e.name) AS president
FROM studio s LEFT JOIN movieexec e ON certno = presno
