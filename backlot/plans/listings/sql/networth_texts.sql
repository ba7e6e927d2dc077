SELECT certno, if(networth < 0, '-', '') || format('{:,}', trunc(abs(networth))::BIGINT) || right(networth::VARCHAR, 3)
           AS networth_text
FROM movieexec
