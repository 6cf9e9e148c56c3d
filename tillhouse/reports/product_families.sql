-- uses: basket_pairs
WITH RECURSIVE counts AS (
    SELECT product_id, count(*) AS baskets FROM basket_members GROUP BY ALL
), links AS (
    SELECT p.product_id, other_id
    FROM basket_pairs p
    JOIN counts a ON a.product_id = p.product_id
    JOIN counts b ON b.product_id = other_id
    WHERE together * 5 >= a.baskets + b.baskets - together
), reached (product_id, relative_id) AS (
    SELECT product_id, product_id FROM counts
    UNION
    SELECT r.product_id, other_id FROM reached r JOIN links l ON l.product_id = relative_id
)
SELECT product_id, min(relative_id) AS family_id,
       count(*) OVER (PARTITION BY min(relative_id)) AS family_size
FROM reached
GROUP BY product_id
