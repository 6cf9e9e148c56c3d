-- uses: gold_orders, unique_products, unique_clients, unique_stores
-- uses: gold_aisles, gold_departments, gold_location_areas, gold_store_types
SELECT l.*, product_name,
       (SELECT min(aisle) FROM gold_aisles WHERE aisle_id = p.aisle_id) AS aisle,
       (SELECT min(department) FROM gold_departments WHERE department_id = p.department_id) AS department,
       fullname,
       (SELECT min(area) FROM gold_location_areas WHERE area_id = c.location_area_id) AS client_area,
       (SELECT min(type) FROM gold_store_types WHERE store_type_id = s.store_type_id) AS store_type,
       (SELECT min(area) FROM gold_location_areas WHERE area_id = s.location_area_id) AS store_area
FROM gold_orders l
LEFT JOIN unique_products p ON p.product_id = l.product_id
LEFT JOIN unique_clients c ON c.id = l.client_id
LEFT JOIN unique_stores s ON s.store_id = l.store_id
