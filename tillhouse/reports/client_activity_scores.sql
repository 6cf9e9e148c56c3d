-- uses: gold_orders
WITH measures AS (
    SELECT client_id, ((SELECT max(load_date) FROM shop_orders) - max(order_date))::INTEGER AS recency_days,
           count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
    FROM gold_orders
    WHERE client_id IS NOT NULL AND order_date <= (SELECT max(load_date) FROM shop_orders)
    GROUP BY client_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY units) - 1) // count(*) OVER ())::INTEGER AS volume_score
FROM measures
