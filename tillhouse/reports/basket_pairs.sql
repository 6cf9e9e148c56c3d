-- uses: basket_members
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_members
)
SELECT a.product_id, b.product_id AS other_id, count(*) AS together,
       count(*) / a.baskets AS confidence,
       count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM members a
JOIN members b ON a.order_id = b.order_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.baskets, b.product_id, b.baskets
HAVING count(*) >= 5
