-- uses: warehouse_cells, star_keys, db_to_bronze
WITH ids AS (
    SELECT * FROM warehouse_cells JOIN star_keys USING (table_name, column_name)
), orphans AS (
    SELECT table_name, column_name, parent_name, cell, count(*) AS child_rows
    FROM (SELECT * FROM ids WHERE kind = 'fk' AND cell IS NOT NULL)
    ANTI JOIN (SELECT * FROM ids WHERE kind = 'pk') USING (parent_name, cell)
    GROUP BY ALL
)
SELECT table_name, column_name, cell::BIGINT AS missing_id, child_rows,
       CASE WHEN EXISTS (FROM db_to_bronze r WHERE r.table_name = parent_name AND c1 = cell)
            THEN 'cleaned_away'
            WHEN EXISTS (FROM landed_rows r WHERE r.table_name = parent_name AND c1 = cell)
            THEN 'deleted'
            ELSE 'unknown' END AS cause
FROM orphans
