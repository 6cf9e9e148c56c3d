-- uses: line_states
SELECT order_id, product_id, order_date, load_date, (load_date - order_date)::INTEGER AS delay_days
FROM (SELECT DISTINCT ON (order_id, product_id) * FROM line_states ORDER BY load_date) arrival
WHERE order_date < (SELECT max(load_date) FROM shop_orders WHERE load_date < arrival.load_date)
