-- The state of every order and product pair in every dump.
-- uses: dated_lines
SELECT load_date, order_id, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       min(client_id) AS client_id, min(store_id) AS store_id, min(order_date) AS order_date
FROM dated_lines
WHERE order_id IS NOT NULL
GROUP BY ALL
