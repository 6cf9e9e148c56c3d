-- uses: raw_rows
SELECT table_name, load_date, column_name, count(*) AS row_count,
       count(*) - count(cell) AS null_count,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
       count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% '))
           AS padded_count,
       count(DISTINCT cell) AS distinct_count, max(length(cell))::INTEGER AS max_length
FROM (SELECT table_name, load_date, unnest(names) AS column_name, unnest(cells) AS cell FROM raw_rows)
GROUP BY ALL
