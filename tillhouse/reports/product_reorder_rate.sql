-- uses: gold_orders
WITH purchases AS (
    SELECT client_id, product_id,
           order_date - lag(order_date) OVER (PARTITION BY client_id, product_id ORDER BY order_date) AS gap
    FROM gold_orders
    WHERE quantity > 0 AND client_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY client_id, product_id, order_date
)
SELECT product_id, count(*) AS purchases, count(DISTINCT client_id) AS buyers,
       count(gap) / count(*) AS reorder_rate, median(gap::DOUBLE) AS median_gap_days
FROM purchases
GROUP BY product_id
