-- uses: oos_history_merge, unique_products
WITH listed AS (
    SELECT product_id, department_id, unnest((SELECT list(DISTINCT date) FROM oos_history_merge)) AS date
    FROM unique_products
)
SELECT date, department_id, count(*) AS product_count, count(first_load_date) AS oos_products,
       oos_products / product_count AS oos_rate
FROM listed
LEFT JOIN oos_history_merge USING (product_id, date)
GROUP BY date, department_id
