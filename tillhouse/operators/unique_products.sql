-- The product dimension with one row per key.
-- uses: gold_products
SELECT DISTINCT ON (product_id) * FROM gold_products WHERE product_id IS NOT NULL ORDER BY ALL
