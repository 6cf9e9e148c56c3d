-- uses: oos_history_merge
SELECT product_id, date, first_load_date, first_load_date > date AS is_late
FROM oos_history_merge
WHERE date = (SELECT max(load_date) - 7 FROM oos_responses)
