-- uses: gold_products, gold_orders, gold_oos
SELECT product_id, product_name, aisle_id, department_id, load_date AS source_load_date,
       CASE WHEN load_date IS NULL THEN 'placeholder'
            WHEN load_date = (SELECT max(load_date) FROM shop_products) THEN 'current'
            ELSE 'restored' END AS origin
FROM (
    SELECT product_id FROM gold_products
    UNION SELECT product_id FROM gold_orders
    UNION SELECT product_id FROM gold_oos
)
LEFT JOIN (
    SELECT DISTINCT ON (product_id) * FROM dated_products
    ORDER BY load_date DESC, product_name, aisle_id, department_id
) USING (product_id)
WHERE product_id IS NOT NULL
