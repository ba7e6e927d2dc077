SELECT s.name, s.address, e.name AS boss, e.address AS boss_addr, e.networth,
       format('{:,}', round(e.networth)::BIGINT) AS networth_text
FROM studio s JOIN movieexec e ON e.certno = s.presno
