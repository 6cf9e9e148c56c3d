-- uses: gold_orders
WITH sold AS (
    SELECT store_id, order_date, count(DISTINCT order_id) AS orders,
           lead(order_date) OVER (PARTITION BY store_id ORDER BY order_date) - order_date AS gap
    FROM gold_orders
    WHERE order_id IS NOT NULL AND store_id IS NOT NULL
      AND order_date < (SELECT max(load_date) FROM shop_orders)
    GROUP BY store_id, order_date
), counted AS (
    SELECT *, min(order_date) FILTER (coalesce(gap, 0) <= 7) OVER (PARTITION BY store_id) AS opened_on
    FROM sold
    QUALIFY order_date >= opened_on
), openings AS (
    SELECT o.opened_on, sum(orders) AS rivals,
           greatest(sum(orders) FILTER (c.opened_on < o.opened_on), 1) AS older
    FROM (SELECT DISTINCT opened_on FROM counted) o
    JOIN counted c ON c.opened_on <= o.opened_on AND c.order_date >= o.opened_on
    GROUP BY ALL
), stores AS (
    SELECT store_id, opened_on, sum(orders) / rivals AS first_share
    FROM counted JOIN openings USING (opened_on)
    GROUP BY store_id, opened_on, rivals
), days AS (
    SELECT order_date, sum(orders)::BIGINT AS day_orders FROM counted GROUP BY ALL
), expected AS (
    SELECT store_id, order_date, first_share * day_orders * coalesce((
        SELECT product(older / rivals) FROM openings o
        WHERE o.opened_on > s.opened_on AND o.opened_on <= d.order_date
    ), 1) AS expected_orders
    FROM stores s JOIN days d ON order_date >= opened_on
)
SELECT store_id, order_date, coalesce(orders, 0) AS order_count, expected_orders,
       2 * sqrt(order_count + 0.375) - 2 * sqrt(expected_orders + 0.375) AS deviation,
       CASE WHEN deviation <= -4 THEN 'low' WHEN deviation >= 4 THEN 'high' ELSE 'ok' END AS status
FROM expected
LEFT JOIN counted USING (store_id, order_date)
