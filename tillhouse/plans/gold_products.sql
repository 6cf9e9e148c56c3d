-- uses: dated_products
SELECT * EXCLUDE (load_date) FROM dated_products
WHERE load_date = (SELECT max(load_date) FROM shop_products)
