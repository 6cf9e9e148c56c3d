-- Every value of the nine warehouse tables, as text.
-- uses: gold_orders, gold_oos, gold_clients, gold_products, gold_stores
-- uses: gold_aisles, gold_departments, gold_location_areas, gold_store_types
WITH warehouse_rows AS (
    SELECT 'orders' AS table_name, to_json(t) AS whole_row FROM gold_orders t
    UNION ALL SELECT 'oos', to_json(t) FROM gold_oos t
    UNION ALL SELECT 'clients', to_json(t) FROM gold_clients t
    UNION ALL SELECT 'products', to_json(t) FROM gold_products t
    UNION ALL SELECT 'stores', to_json(t) FROM gold_stores t
    UNION ALL SELECT 'aisles', to_json(t) FROM gold_aisles t
    UNION ALL SELECT 'departments', to_json(t) FROM gold_departments t
    UNION ALL SELECT 'location_areas', to_json(t) FROM gold_location_areas t
    UNION ALL SELECT 'store_types', to_json(t) FROM gold_store_types t
)
SELECT *, whole_row ->> column_name AS cell
FROM (SELECT *, unnest(json_keys(whole_row)) AS column_name FROM warehouse_rows)
