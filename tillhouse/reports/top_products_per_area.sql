-- uses: gold_orders, unique_stores, unique_products
WITH monthly AS (
    SELECT location_area_id, date_trunc('month', order_date)::DATE AS order_month, product_id,
           sum(quantity)::BIGINT AS units
    FROM gold_orders
    JOIN unique_stores USING (store_id)
    WHERE quantity > 0 AND order_date IS NOT NULL AND location_area_id IS NOT NULL
    GROUP BY ALL
)
SELECT location_area_id, order_month,
       row_number() OVER (
           PARTITION BY location_area_id, order_month ORDER BY units DESC, product_id)::INTEGER AS place,
       product_id, product_name, units
FROM monthly
LEFT JOIN unique_products USING (product_id)
QUALIFY place <= 10
