-- uses: dated_products
SELECT DISTINCT ON (product_id) product_id, product_name, aisle_id, department_id, load_date
FROM dated_products
WHERE product_id IS NOT NULL
ORDER BY load_date DESC, product_name, aisle_id, department_id
