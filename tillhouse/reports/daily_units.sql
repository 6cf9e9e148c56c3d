-- The units sold of each product on each date.
-- uses: gold_orders
SELECT product_id, order_date AS date, sum(quantity)::BIGINT AS units
FROM gold_orders
WHERE quantity > 0
GROUP BY ALL
