-- The distinct records of the sound CSV files per table and run date, as maps of their filled
-- columns: `cells` holds the text, `digits` what of it reads as a whole number.
-- uses: csv_file_check
WITH entries AS (
    SELECT DISTINCT table_name, load_date,
           list_sort([{'key': h.fields[i], 'value': r.fields[i]}
                      FOR i IN range(1, len(h.fields) + 1) IF r.fields[i] <> '']) AS entries
    FROM csv_file_check
    JOIN csv_records h USING (file_id)
    JOIN csv_records r USING (file_id)
    WHERE status = 'ok' AND h.record_no = 1 AND r.record_no > 1
)
SELECT table_name, load_date, map_from_entries(entries) AS cells,
       map([e.key FOR e IN entries],
           [regexp_extract(e.value, '^[\x00-\x20\x7f]*([+-]?\d+)[\x00-\x20\x7f]*$', 1)
            FOR e IN entries]) AS digits
FROM entries
