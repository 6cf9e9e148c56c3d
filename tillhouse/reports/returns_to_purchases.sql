-- uses: gold_orders
WITH days AS (
    SELECT client_id, product_id, order_date,
           sum(greatest(quantity, 0))::BIGINT AS bought, -sum(least(quantity, 0))::BIGINT AS returned
    FROM gold_orders
    WHERE client_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), with_past AS (
    SELECT r.client_id, r.product_id, r.order_date, r.bought, r.returned,
           max(p.order_date) FILTER (p.bought > 0) AS purchase_date,
           list(p.bought - p.returned ORDER BY p.order_date) AS movements
    FROM days r
    JOIN days p USING (client_id, product_id)
    WHERE r.returned > 0 AND p.order_date <= r.order_date
    GROUP BY ALL
), with_stock AS (
    -- What the client held before the day, followed day by day and never less than nothing.
    SELECT *, list_reduce([0::BIGINT] || movements[:-2], lambda held, moved: greatest(held + moved, 0)) AS held
    FROM with_past
)
SELECT client_id, product_id, order_date AS return_date, returned AS returned_units, purchase_date,
       (order_date - purchase_date)::INTEGER AS days_since_purchase,
       greatest(returned - bought - held, 0) AS uncovered_units
FROM with_stock
