SELECT s.name,
       unnest([1, 2, 3, 4, 5]) AS pos,
       unnest(['영화사 이름', '주소', '사장', '사장 주소', '재산액수']) AS label,
       unnest([s.name, s.address, e.name, e.address, format('{:,}', round(e.networth)::BIGINT) || '원']) AS value
FROM studio s JOIN movieexec e ON e.certno = s.presno
