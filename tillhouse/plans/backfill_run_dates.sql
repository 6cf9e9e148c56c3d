-- uses: landed_rows
WITH distinct_rows AS (
    SELECT *, c2 IS NULL AND table_name <> 'stores' AS is_dropped, count(*) AS copies
    FROM landed_rows
    GROUP BY ALL
), expected AS (
    SELECT load_date, unnest(['orders', 'clients', 'products', 'stores', 'aisles', 'departments',
                              'location_areas', 'store_types']) AS table_name
    FROM (SELECT DISTINCT load_date FROM landed_rows)
)
SELECT load_date, table_name, if(count(copies) > 0, 'loaded', 'missing') AS status,
       coalesce(sum(copies), 0)::BIGINT AS bronze_rows,
       coalesce(sum(copies - 1), 0)::BIGINT AS duplicate_rows,
       count(*) FILTER (is_dropped) AS null_rows,
       count(*) FILTER (NOT is_dropped) AS silver_rows
FROM expected
LEFT JOIN distinct_rows USING (load_date, table_name)
GROUP BY ALL
