-- The records of every well quoted CSV file as lists of values, numbered from 1 with the header.
WITH terminated AS (
    SELECT file_id, if(ends_with(content, chr(10)), content, content || chr(13) || chr(10)) AS text
    FROM landed_csv
), split AS (
    SELECT file_id, regexp_extract_all(text, '((?:"[^"]*"|[^"\r\n])*)\r?\n', 1) AS records
    FROM terminated
    WHERE regexp_full_match(text, '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*')
), numbered AS (
    SELECT file_id, generate_subscripts(records, 1) AS record_no, unnest(records) AS record FROM split
)
SELECT file_id, record_no,
       [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS fields
FROM numbered
