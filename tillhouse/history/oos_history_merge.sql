-- uses: typed_records
SELECT product_id, date, min(load_date) AS first_load_date, max(load_date) AS last_load_date
FROM typed_records
WHERE product_id IS NOT NULL AND date IS NOT NULL
GROUP BY ALL
