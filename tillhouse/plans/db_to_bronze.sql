-- uses: landed_rows
SELECT * FROM landed_rows QUALIFY load_date = max(load_date) OVER (PARTITION BY table_name)
