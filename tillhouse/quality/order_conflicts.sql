-- uses: gold_orders
SELECT order_id, count(*) AS line_count, count(DISTINCT client_id) AS client_count,
       count(DISTINCT store_id) AS store_count, count(DISTINCT order_date) AS date_count,
       count(DISTINCT product_id) FILTER (product_lines > 1) AS repeated_products
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS product_lines FROM gold_orders)
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING client_count > 1 OR store_count > 1 OR date_count > 1 OR repeated_products > 0
