-- uses: oos_history_merge, daily_units, basket_pairs, unique_products
WITH pair_days AS (
    SELECT p.product_id, other_id,
           unnest((SELECT range(min(load_date), max(load_date), INTERVAL 1 DAY) FROM oos_responses))::DATE
               AS date
    FROM basket_pairs p
    JOIN unique_products a ON a.product_id = p.product_id
    JOIN unique_products b ON b.product_id = other_id
    WHERE a.aisle_id = b.aisle_id
)
SELECT p.product_id, other_id, count(h.date) AS oos_days,
       coalesce(sum(units) FILTER (h.date IS NOT NULL), 0)::BIGINT AS units_during,
       coalesce(sum(units) FILTER (h.date IS NULL), 0)::BIGINT AS units_otherwise,
       (units_during / oos_days) / (nullif(units_otherwise, 0) / (count(*) - oos_days)) AS uplift
FROM pair_days p
LEFT JOIN oos_history_merge h ON h.product_id = p.product_id AND h.date = p.date
LEFT JOIN daily_units u ON u.product_id = other_id AND u.date = p.date
GROUP BY p.product_id, other_id
HAVING oos_days > 0
