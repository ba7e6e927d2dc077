SELECT certno, unnest(['name', 'address', 'networth']) AS field, unnest([name, address, networth::VARCHAR]) AS value
FROM movieexec
