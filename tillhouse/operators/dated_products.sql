-- The cleaned rows of every product dump.
SELECT load_date, product_id, trim(product_name, ' ') AS product_name, aisle_id, department_id
FROM (SELECT DISTINCT * FROM shop_products WHERE product_name <> '')
