-- uses: warehouse_cells, star_keys
SELECT table_name, TRY_CAST(cell AS BIGINT) AS key_value, count(*) AS row_count,
       count(DISTINCT whole_row::TEXT) AS variants,
       CASE WHEN cell IS NULL THEN 'null_key' WHEN variants = 1 THEN 'equal_rows'
            ELSE 'conflict' END AS problem
FROM warehouse_cells
JOIN star_keys USING (table_name, column_name)
WHERE kind = 'pk'
GROUP BY table_name, cell
HAVING cell IS NULL OR count(*) > 1
