-- uses: gold_orders, unique_products
WITH assortment AS (
    SELECT product_id, coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units
    FROM gold_orders
    FULL JOIN unique_products USING (product_id)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best_first AS place, sum(units) OVER best_first AS so_far,
           sum(units) OVER () AS all_units
    FROM assortment
    WINDOW best_first AS (ORDER BY units DESC, product_id)
)
SELECT product_id, units, place, so_far::BIGINT AS cumulative_units,
       CASE WHEN units = 0 THEN 'unsold' WHEN (so_far - units) * 100 < all_units * 80 THEN 'A'
            WHEN (so_far - units) * 100 < all_units * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
