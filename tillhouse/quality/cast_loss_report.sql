-- uses: distinct_order_rows, typed_records
SELECT *, count(*) AS row_count
FROM (
    SELECT 'orders' AS table_name, 'quantity' AS column_name, load_date, raw_quantity AS raw_value
    FROM distinct_order_rows WHERE product_id IS NOT NULL AND quantity IS NULL
    UNION ALL
    SELECT 'orders', 'order_date', load_date, raw_date
    FROM distinct_order_rows WHERE product_id IS NOT NULL AND order_date IS NULL
    UNION ALL
    SELECT 'oos', 'product_id', load_date, raw_product FROM typed_records WHERE product_id IS NULL
    UNION ALL
    SELECT 'oos', 'date', load_date, raw_date FROM typed_records WHERE date IS NULL
)
WHERE raw_value IS NOT NULL
GROUP BY ALL
