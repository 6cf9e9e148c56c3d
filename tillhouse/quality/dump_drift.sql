-- uses: landed_rows
WITH distinct_rows AS (
    SELECT DISTINCT table_name, load_date, to_json([c1, c2, c3, c4, c5, c6])::TEXT AS content
    FROM landed_rows
), sizes AS (
    SELECT table_name, load_date, count(*) AS new_rows, lag(count(*)) OVER in_time AS old_rows,
           lag(load_date) OVER in_time AS previous_load_date
    FROM distinct_rows
    GROUP BY table_name, load_date
    WINDOW in_time AS (PARTITION BY table_name ORDER BY load_date)
), kept AS (
    SELECT *, (
        SELECT count(*) FROM distinct_rows n JOIN distinct_rows o USING (table_name, content)
        WHERE n.table_name = s.table_name AND n.load_date = s.load_date
          AND o.load_date = s.previous_load_date
    ) AS kept_rows
    FROM sizes s
    WHERE previous_load_date IS NOT NULL
)
SELECT table_name, load_date, previous_load_date, kept_rows, new_rows - kept_rows AS added_rows,
       old_rows - kept_rows AS removed_rows,
       (added_rows + removed_rows) / (kept_rows + added_rows + removed_rows) AS change_share
FROM kept
