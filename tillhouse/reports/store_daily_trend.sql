-- uses: gold_orders
WITH daily AS (
    SELECT store_id, order_date, count(DISTINCT order_id) AS order_count,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM gold_orders
    GROUP BY ALL
)
SELECT d.*, sum(if(d.order_date - e.order_date < 7, e.units, 0))::BIGINT AS units_7d,
       sum(if(d.order_date - e.order_date = 7, e.units, 0))::BIGINT AS units_week_before,
       sum(e.units)::BIGINT AS running_units
FROM daily d
JOIN daily e ON e.store_id = d.store_id AND e.order_date <= d.order_date
GROUP BY ALL
