-- uses: csv_records
WITH listed (table_name, required) AS (VALUES
    ('orders', ['order_id', 'product_id', 'client_id', 'store_id', 'quantity', 'order_date']),
    ('clients', ['id', 'fullname', 'location_area_id']),
    ('products', ['product_id', 'product_name', 'aisle_id', 'department_id']),
    ('stores', ['store_id', 'location_area_id', 'store_type_id']),
    ('aisles', ['aisle_id', 'aisle']),
    ('departments', ['department_id', 'department']),
    ('location_areas', ['area_id', 'area']),
    ('store_types', ['store_type_id', 'type'])
), shapes AS (
    SELECT file_id, arg_min(fields, record_no) AS header, count(*) - 1 AS data_records,
           count(DISTINCT len(fields)) AS widths
    FROM csv_records
    GROUP BY ALL
), judged AS (
    SELECT *, [n FOR n IN required IF NOT list_contains(header, n)] AS missing,
           [n FOR n IN header IF NOT list_contains(required, n)] AS extra,
           CASE WHEN required IS NULL THEN 'unknown_table'
                WHEN coalesce(content, '') = '' THEN 'empty'
                WHEN header IS NULL OR widths > 1 OR list_unique(header) < len(header) THEN 'malformed'
                WHEN NOT list_has_all(header, required) THEN 'missing_column'
                ELSE 'ok' END AS status
    FROM landed_csv
    LEFT JOIN listed USING (table_name)
    LEFT JOIN shapes USING (file_id)
)
SELECT file_id, load_date, table_name, status, if(status = 'ok', data_records, NULL) AS records,
       if(status IN ('ok', 'missing_column'),
          coalesce(array_to_string(list_sort(missing), ','), ''), NULL) AS missing_columns,
       if(status IN ('ok', 'missing_column'),
          coalesce(array_to_string(list_sort(extra), ','), ''), NULL) AS extra_columns
FROM judged
