-- The store dimension with one row per key.
-- uses: gold_stores
SELECT DISTINCT ON (store_id) * FROM gold_stores WHERE store_id IS NOT NULL ORDER BY ALL
