-- uses: dated_lines
SELECT * EXCLUDE (load_date) FROM dated_lines
WHERE load_date = (SELECT max(load_date) FROM shop_orders)
