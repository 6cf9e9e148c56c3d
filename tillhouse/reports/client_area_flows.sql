-- uses: gold_orders, unique_clients, unique_stores
SELECT c.location_area_id AS home_area_id, s.location_area_id AS store_area_id, count(*) AS line_count,
       count(DISTINCT client_id) AS client_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) / sum(count(*)) OVER (PARTITION BY c.location_area_id) AS line_share
FROM gold_orders l
LEFT JOIN unique_clients c ON c.id = l.client_id
LEFT JOIN unique_stores s ON s.store_id = l.store_id
GROUP BY c.location_area_id, s.location_area_id
