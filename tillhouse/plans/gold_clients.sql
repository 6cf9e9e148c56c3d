-- uses: dated_clients
SELECT * EXCLUDE (load_date) FROM dated_clients
WHERE load_date = (SELECT max(load_date) FROM shop_clients)
