-- uses: gold_orders, dated_clients, dated_products
WITH keys AS (
    SELECT kind, id, (row_number() OVER (PARTITION BY kind ORDER BY min(load_date), id))::INT AS key
    FROM (
        SELECT 'client' AS kind, id, load_date FROM dated_clients
        UNION ALL SELECT 'product', product_id, load_date FROM dated_products
        UNION ALL SELECT 'store', store_id, load_date FROM shop_stores
    )
    WHERE id IS NOT NULL
    GROUP BY kind, id
)
SELECT o.*,
       if(client_id IS NULL, NULL, coalesce(c.key, 0)) AS client_key,
       if(product_id IS NULL, NULL, coalesce(p.key, 0)) AS product_key,
       if(store_id IS NULL, NULL, coalesce(s.key, 0)) AS store_key
FROM gold_orders o
LEFT JOIN keys c ON c.kind = 'client' AND c.id = client_id
LEFT JOIN keys p ON p.kind = 'product' AND p.id = product_id
LEFT JOIN keys s ON s.kind = 'store' AND s.id = store_id
