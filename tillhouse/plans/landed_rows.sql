-- The rows of all dumps as CSV holds them: text, with empty text as null.
-- uses: raw_rows
SELECT table_name, load_date, nullif(cells[1], '') AS c1, nullif(cells[2], '') AS c2,
       nullif(cells[3], '') AS c3, nullif(cells[4], '') AS c4, nullif(cells[5], '') AS c5,
       nullif(cells[6], '') AS c6
FROM raw_rows
