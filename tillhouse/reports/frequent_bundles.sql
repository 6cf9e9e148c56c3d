-- uses: basket_members
WITH twos AS (
    SELECT order_id, a.product_id AS p1, b.product_id AS p2
    FROM basket_members a JOIN basket_members b USING (order_id)
    WHERE a.product_id < b.product_id
    QUALIFY count(*) OVER (PARTITION BY a.product_id, b.product_id) >= 10
), threes AS (
    SELECT order_id, p1, a.p2, b.p2 AS p3
    FROM twos a JOIN twos b USING (order_id, p1)
    WHERE a.p2 < b.p2
    QUALIFY count(*) OVER (PARTITION BY p1, a.p2, b.p2) >= 10
)
SELECT p1 AS product_1, p2 AS product_2, p3 AS product_3, NULL::BIGINT AS product_4,
       count(*) AS basket_count
FROM threes
GROUP BY ALL
UNION ALL
SELECT p1, p2, a.p3, b.p3, count(*)
FROM threes a JOIN threes b USING (order_id, p1, p2)
WHERE a.p3 < b.p3
GROUP BY ALL
HAVING count(*) >= 10
