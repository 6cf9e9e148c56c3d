-- The distinct products of every order.
-- uses: gold_orders
SELECT DISTINCT order_id, product_id FROM gold_orders WHERE order_id IS NOT NULL
