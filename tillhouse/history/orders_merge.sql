-- uses: orders_change_feed
WITH last_changes AS (
    SELECT order_id, product_id, max(load_date) FILTER (change_type = 'insert') AS inserted,
           max(load_date) AS updated
    FROM orders_change_feed
    GROUP BY ALL
)
SELECT s.* EXCLUDE (load_date),
       coalesce(inserted, (SELECT min(load_date) FROM shop_orders)) AS inserted_on,
       coalesce(updated, (SELECT min(load_date) FROM shop_orders)) AS updated_on
FROM line_states s
LEFT JOIN last_changes USING (order_id, product_id)
WHERE load_date = (SELECT max(load_date) FROM shop_orders)
