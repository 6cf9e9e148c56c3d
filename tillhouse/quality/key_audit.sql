-- uses: pk_violations, fk_orphans
WITH counted AS (
    SELECT table_name, column_name, kind, coalesce(if(
        kind = 'pk',
        (SELECT sum(if(key_value IS NULL, row_count, 1)) FROM pk_violations v
         WHERE v.table_name = k.table_name),
        (SELECT sum(child_rows) FROM fk_orphans o
         WHERE o.table_name = k.table_name AND o.column_name = k.column_name)
    ), 0)::BIGINT AS violations
    FROM star_keys k
)
SELECT *, max(violations) OVER () = 0 AS accepted FROM counted
