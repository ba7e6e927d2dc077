SELECT s.name, networth FROM studio s LEFT JOIN movieexec ON certno = presno
