-- The client dimension with one row per key.
-- uses: gold_clients
SELECT DISTINCT ON (id) * FROM gold_clients WHERE id IS NOT NULL ORDER BY ALL
