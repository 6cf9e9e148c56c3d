-- uses: gold_orders
WITH voted AS (
    SELECT *, count(client_id) OVER (PARTITION BY order_id, client_id) AS client_votes,
           count(store_id) OVER (PARTITION BY order_id, store_id) AS store_votes,
           count(order_date) OVER (PARTITION BY order_id, order_date) AS date_votes
    FROM gold_orders
    WHERE order_id IS NOT NULL
)
SELECT order_id, first(v.client_id ORDER BY client_votes DESC, v.client_id) AS client_id,
       first(v.store_id ORDER BY store_votes DESC, v.store_id) AS store_id,
       first(v.order_date ORDER BY date_votes DESC, v.order_date) AS order_date,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       greatest(count(DISTINCT v.client_id), count(DISTINCT v.store_id), count(DISTINCT v.order_date)) > 1
           AS is_disputed
FROM voted v
GROUP BY order_id
