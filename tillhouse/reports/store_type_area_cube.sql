-- uses: gold_orders, unique_stores
SELECT grouping(store_type_id, location_area_id, weekday)::INTEGER AS grouping_mask,
       store_type_id, location_area_id, weekday, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT client_id) AS client_count,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, isodow(order_date)::INTEGER AS weekday FROM gold_orders)
LEFT JOIN unique_stores USING (store_id)
GROUP BY CUBE (store_type_id, location_area_id, weekday)
HAVING count(*) > 0
