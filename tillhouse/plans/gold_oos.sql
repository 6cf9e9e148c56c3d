-- uses: typed_records
SELECT product_id, date FROM typed_records
WHERE load_date = (SELECT max(load_date) FROM oos_responses)
