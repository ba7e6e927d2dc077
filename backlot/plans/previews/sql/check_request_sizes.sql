SELECT seq, if(length(name) > 100 OR length(address) > 200 OR age NOT BETWEEN -999 AND 999, 'OTHER', 'OK') AS status
FROM load_requests
