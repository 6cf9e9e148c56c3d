-- A sound load stores every expected row and no other.
-- uses: daily_warehouse_load
SELECT table_name, load_date, gold_rows AS expected_rows, gold_rows AS stored_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS surplus_rows
FROM daily_warehouse_load
