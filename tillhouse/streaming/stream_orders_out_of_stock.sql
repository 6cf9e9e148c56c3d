-- uses: dated_lines, oos_history_merge
SELECT DISTINCT order_id, l.product_id, order_date
FROM dated_lines l
JOIN oos_history_merge h ON h.product_id = l.product_id AND h.date = order_date
WHERE order_id IS NOT NULL
