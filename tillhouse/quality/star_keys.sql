-- The fifteen keys of the star, each with the dimension whose ids it holds.
SELECT *, if(table_name = parent_name, 'pk', 'fk') AS kind
FROM (VALUES
    ('aisles', 'aisle_id', 'aisles'),
    ('clients', 'id', 'clients'),
    ('departments', 'department_id', 'departments'),
    ('location_areas', 'area_id', 'location_areas'),
    ('products', 'product_id', 'products'),
    ('store_types', 'store_type_id', 'store_types'),
    ('stores', 'store_id', 'stores'),
    ('orders', 'client_id', 'clients'),
    ('orders', 'product_id', 'products'),
    ('orders', 'store_id', 'stores'),
    ('products', 'aisle_id', 'aisles'),
    ('products', 'department_id', 'departments'),
    ('stores', 'location_area_id', 'location_areas'),
    ('stores', 'store_type_id', 'store_types'),
    ('oos', 'product_id', 'products')
) AS t (table_name, column_name, parent_name)
