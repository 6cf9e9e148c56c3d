-- uses: gold_orders, unique_products
SELECT CASE grouping(order_month, department_id, aisle_id)
           WHEN 0 THEN 'aisle' WHEN 1 THEN 'department' WHEN 3 THEN 'month' ELSE 'total'
       END AS grouping_level,
       order_month, department_id, aisle_id, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM gold_orders)
LEFT JOIN unique_products USING (product_id)
GROUP BY ROLLUP (order_month, department_id, aisle_id)
HAVING count(*) > 0
