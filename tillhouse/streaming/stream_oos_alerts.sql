-- uses: oos_history_merge
SELECT a.product_id, a.date AS alert_date,
       greatest(a.first_load_date, b.first_load_date, c.first_load_date) AS known_on
FROM oos_history_merge a
JOIN oos_history_merge b ON b.product_id = a.product_id AND b.date = a.date - 1
JOIN oos_history_merge c ON c.product_id = a.product_id AND c.date = a.date - 2
