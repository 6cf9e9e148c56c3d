-- uses: gold_orders, products_history
WITH spans AS (
    SELECT *, lead(valid_from, 1, 'infinity'::DATE) OVER (PARTITION BY product_id ORDER BY version_no)
        AS replaced_on
    FROM products_history
)
SELECT order_id, l.product_id, quantity, order_date, version_no, aisle_id, department_id
FROM gold_orders l
LEFT JOIN spans s ON s.product_id = l.product_id AND order_date < replaced_on
    AND order_date >= if(version_no = 1, '-infinity'::DATE, valid_from)
