-- uses: dated_lines
WITH totals AS (
    SELECT load_date, store_id, order_date, count(*) AS line_count,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM dated_lines
    GROUP BY ALL
)
SELECT coalesce(n.store_id, o.store_id) AS store_id, coalesce(n.order_date, o.order_date) AS order_date,
       n.line_count, n.units,
       CASE WHEN o.units IS NULL THEN 'inserted' WHEN n.units IS NULL THEN 'deleted'
            WHEN o.units = n.units AND o.line_count = n.line_count THEN 'kept'
            ELSE 'updated' END AS outcome
FROM (FROM totals WHERE load_date = (SELECT min(load_date) FROM shop_orders)) o
FULL JOIN (FROM totals WHERE load_date = (SELECT max(load_date) FROM shop_orders)) n
    ON o.store_id IS NOT DISTINCT FROM n.store_id AND o.order_date IS NOT DISTINCT FROM n.order_date
