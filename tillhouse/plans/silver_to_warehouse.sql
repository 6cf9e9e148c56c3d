-- uses: warehouse_cells
WITH listed AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('orders', ['order_id', 'product_id', 'client_id', 'store_id', 'quantity', 'order_date']),
        ('oos', ['product_id', 'date']),
        ('clients', ['id', 'fullname', 'location_area_id']),
        ('products', ['product_id', 'product_name', 'aisle_id', 'department_id']),
        ('stores', ['store_id', 'location_area_id', 'store_type_id']),
        ('aisles', ['aisle_id', 'aisle']),
        ('departments', ['department_id', 'department']),
        ('location_areas', ['area_id', 'area']),
        ('store_types', ['store_type_id', 'type'])
    ) AS t (table_name, names)
), typed AS (
    SELECT *, CASE WHEN column_name LIKE '%id' THEN 'bigint'
                   WHEN column_name LIKE '%date' THEN 'date'
                   WHEN column_name = 'quantity' THEN 'int'
                   ELSE 'string' END AS data_type
    FROM listed
)
SELECT if(t.table_name IN ('orders', 'oos'), 'fct_', 'dim_') || t.table_name AS table_name,
       column_name, data_type, count(whole_row) AS row_count,
       count(whole_row) - count(cell) AS null_count,
       if(data_type LIKE '%int', min(TRY_CAST(cell AS BIGINT))::TEXT, min(cell)) AS min_value,
       if(data_type LIKE '%int', max(TRY_CAST(cell AS BIGINT))::TEXT, max(cell)) AS max_value
FROM typed t
LEFT JOIN warehouse_cells USING (table_name, column_name)
GROUP BY t.table_name, column_name, data_type
