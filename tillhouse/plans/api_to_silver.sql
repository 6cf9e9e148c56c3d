-- uses: response_records
SELECT DISTINCT load_date, product_id, date FROM response_records
