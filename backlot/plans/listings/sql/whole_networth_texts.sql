SELECT certno, format('{:,}', round(networth)::BIGINT) AS networth_text FROM movieexec
