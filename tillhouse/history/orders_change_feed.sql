-- uses: line_states
WITH steps AS (
    SELECT load_date AS old_date, lead(load_date) OVER (ORDER BY load_date) AS new_date
    FROM (SELECT DISTINCT load_date FROM shop_orders)
    QUALIFY new_date IS NOT NULL
)
SELECT new_date AS load_date, order_id, product_id,
       CASE WHEN o.units IS NULL THEN 'insert' WHEN n.units IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.units AS old_units, n.units AS new_units,
       if(n.units IS NULL, o.client_id, n.client_id) AS client_id,
       if(n.units IS NULL, o.store_id, n.store_id) AS store_id,
       if(n.units IS NULL, o.order_date, n.order_date) AS order_date
FROM (FROM line_states JOIN steps ON load_date = old_date) o
FULL JOIN (FROM line_states JOIN steps ON load_date = new_date) n USING (new_date, order_id, product_id)
WHERE (o.units, o.client_id, o.store_id, o.order_date)
    IS DISTINCT FROM (n.units, n.client_id, n.store_id, n.order_date)
