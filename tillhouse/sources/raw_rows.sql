-- The rows of all dumps of the eight shop tables, their columns as a list of texts.
SELECT 'orders' AS table_name, load_date,
       ['order_id', 'product_id', 'client_id', 'store_id', 'quantity', 'order_date'] AS names,
       [order_id::TEXT, product_id::TEXT, client_id::TEXT, store_id::TEXT, quantity, order_date] AS cells
FROM shop_orders
UNION ALL
SELECT 'clients', load_date, ['id', 'fullname', 'location_area_id'],
       [id::TEXT, fullname, location_area_id::TEXT]
FROM shop_clients
UNION ALL
SELECT 'products', load_date, ['product_id', 'product_name', 'aisle_id', 'department_id'],
       [product_id::TEXT, product_name, aisle_id::TEXT, department_id::TEXT]
FROM shop_products
UNION ALL
SELECT 'stores', load_date, ['store_id', 'location_area_id', 'store_type_id'],
       [store_id::TEXT, location_area_id::TEXT, store_type_id::TEXT]
FROM shop_stores
UNION ALL
SELECT 'aisles', load_date, ['aisle_id', 'aisle'], [aisle_id::TEXT, aisle]
FROM shop_aisles
UNION ALL
SELECT 'departments', load_date, ['department_id', 'department'], [department_id::TEXT, department]
FROM shop_departments
UNION ALL
SELECT 'location_areas', load_date, ['area_id', 'area'], [area_id::TEXT, area]
FROM shop_location_areas
UNION ALL
SELECT 'store_types', load_date, ['store_type_id', 'type'], [store_type_id::TEXT, type]
FROM shop_store_types
