SELECT certno, concat(name, '(', address, '): ', networth, '원') AS caption FROM movieexec
