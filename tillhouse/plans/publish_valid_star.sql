-- uses: gold_orders, gold_oos, unique_clients, unique_products, unique_stores
-- uses: gold_aisles, gold_departments, gold_location_areas, gold_store_types
WITH products AS (
    SELECT * FROM unique_products
    WHERE (aisle_id IS NULL OR aisle_id IN (SELECT aisle_id FROM gold_aisles))
      AND (department_id IS NULL OR department_id IN (SELECT department_id FROM gold_departments))
), stores AS (
    SELECT * FROM unique_stores
    WHERE (location_area_id IS NULL OR location_area_id IN (SELECT area_id FROM gold_location_areas))
      AND (store_type_id IS NULL OR store_type_id IN (SELECT store_type_id FROM gold_store_types))
), lines AS (
    SELECT * FROM gold_orders
    WHERE product_id IN (SELECT product_id FROM products)
      AND (client_id IS NULL OR client_id IN (SELECT id FROM unique_clients))
      AND (store_id IS NULL OR store_id IN (SELECT store_id FROM stores))
), oos AS (
    SELECT * FROM gold_oos WHERE product_id IS NULL OR product_id IN (SELECT product_id FROM products)
), counts (table_name, gold_rows, keyed, linked) AS (
    SELECT 'orders', count(*), count(*), (SELECT count(*) FROM lines) FROM gold_orders
    UNION ALL
    SELECT 'oos', count(*), count(*), (SELECT count(*) FROM oos) FROM gold_oos
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT product_id), (SELECT count(*) FROM products)
    FROM gold_products
    UNION ALL
    SELECT 'stores', count(*), count(DISTINCT store_id), (SELECT count(*) FROM stores) FROM gold_stores
    UNION ALL
    SELECT 'clients', count(*), count(DISTINCT id), NULL FROM gold_clients
    UNION ALL
    SELECT 'aisles', count(*), count(DISTINCT aisle_id), NULL FROM gold_aisles
    UNION ALL
    SELECT 'departments', count(*), count(DISTINCT department_id), NULL FROM gold_departments
    UNION ALL
    SELECT 'location_areas', count(*), count(DISTINCT area_id), NULL FROM gold_location_areas
    UNION ALL
    SELECT 'store_types', count(*), count(DISTINCT store_type_id), NULL FROM gold_store_types
)
SELECT table_name, gold_rows, gold_rows - keyed AS key_rejects,
       coalesce(keyed - linked, 0) AS orphan_rejects, coalesce(linked, keyed) AS published_rows
FROM counts
