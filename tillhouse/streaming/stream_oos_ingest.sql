-- uses: oos_history_merge
SELECT product_id, date FROM oos_history_merge
