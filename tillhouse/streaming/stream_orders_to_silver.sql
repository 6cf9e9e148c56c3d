SELECT DISTINCT * REPLACE (nullif(quantity, '') AS quantity, nullif(order_date, '') AS order_date)
FROM shop_orders
WHERE product_id IS NOT NULL
