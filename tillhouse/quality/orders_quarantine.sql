-- uses: distinct_order_rows, unique_products, unique_clients, unique_stores
SELECT * FROM (
    SELECT order_id, r.product_id, client_id, r.store_id, raw_quantity AS quantity,
           raw_date AS order_date, copies,
           concat_ws(',',
               if(r.product_id IS NULL, 'no_product', NULL),
               if(raw_quantity IS NOT NULL AND r.quantity IS NULL, 'bad_quantity', NULL),
               if(raw_date IS NOT NULL AND r.order_date IS NULL, 'bad_date', NULL),
               if(r.product_id IS NOT NULL AND p.product_id IS NULL, 'unknown_product', NULL),
               if(client_id IS NOT NULL AND c.id IS NULL, 'unknown_client', NULL),
               if(r.store_id IS NOT NULL AND s.store_id IS NULL, 'unknown_store', NULL)) AS reasons
    FROM distinct_order_rows r
    LEFT JOIN unique_products p ON p.product_id = r.product_id
    LEFT JOIN unique_clients c ON c.id = r.client_id
    LEFT JOIN unique_stores s ON s.store_id = r.store_id
    WHERE load_date = (SELECT max(load_date) FROM shop_orders)
)
WHERE reasons <> ''
