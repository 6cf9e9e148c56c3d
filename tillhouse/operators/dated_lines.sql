-- The cleaned and typed lines of every order dump.
-- uses: distinct_order_rows
SELECT load_date, order_id, product_id, client_id, store_id, quantity, order_date
FROM distinct_order_rows
WHERE product_id IS NOT NULL
