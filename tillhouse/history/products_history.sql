-- uses: dated_products
WITH dumps AS (
    SELECT load_date, row_number() OVER (ORDER BY load_date) AS dump_no
    FROM (SELECT DISTINCT load_date FROM shop_products)
), numbered AS (
    SELECT *, dump_no - row_number() OVER (
               PARTITION BY product_id, product_name, aisle_id, department_id ORDER BY load_date) AS run
    FROM (SELECT DISTINCT ON (load_date, product_id) * FROM dated_products ORDER BY ALL)
    JOIN dumps USING (load_date)
    WHERE product_id IS NOT NULL
), runs AS (
    SELECT product_id, product_name, aisle_id, department_id, run, min(load_date) AS valid_from,
           max(dump_no) AS last_dump
    FROM numbered
    GROUP BY ALL
)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY valid_from)::INTEGER AS version_no,
       product_name, aisle_id, department_id, valid_from, load_date AS valid_to
FROM runs
LEFT JOIN dumps ON dump_no = last_dump + 1
