-- uses: raw_rows
WITH cleaned AS (
    SELECT table_name, load_date, names, cells[1]::BIGINT AS key_value,
           [cells[1], trim(cells[2], ' ')] || cells[3:] AS clean_cells
    FROM raw_rows
    WHERE table_name <> 'orders' AND cells[1] IS NOT NULL AND (cells[2] <> '' OR table_name = 'stores')
), least_rows AS (
    SELECT * FROM cleaned
    QUALIFY 1 = row_number() OVER (
        PARTITION BY table_name, load_date, key_value
        ORDER BY if(table_name = 'stores', TRY_CAST(clean_cells[2] AS BIGINT), 0), clean_cells[2],
                 clean_cells[3]::BIGINT, clean_cells[4]::BIGINT)
), attributes AS (
    SELECT table_name, load_date AS dump_date, key_value,
           unnest(names[2:]) AS column_name, unnest(clean_cells[2:]) AS cell
    FROM least_rows
), steps AS (
    SELECT *, lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS previous_date
    FROM (SELECT DISTINCT table_name, load_date FROM raw_rows)
    QUALIFY previous_date IS NOT NULL
), sides AS (
    SELECT * FROM steps JOIN attributes USING (table_name)
)
SELECT table_name, load_date, key_value, column_name,
       CASE WHEN o.dump_date IS NULL THEN 'insert'
            WHEN n.dump_date IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       o.cell AS old_value, n.cell AS new_value
FROM (SELECT * FROM sides WHERE dump_date = previous_date) o
FULL JOIN (SELECT * FROM sides WHERE dump_date = load_date) n
    USING (table_name, load_date, key_value, column_name)
WHERE change_type <> 'update' OR old_value IS DISTINCT FROM new_value
