-- The distinct rows of every order dump, with their copies and both their raw and typed values.
WITH counted AS (
    SELECT load_date, order_id, product_id, client_id, store_id,
           nullif(quantity, '') AS raw_quantity, nullif(order_date, '') AS raw_date,
           count(*) AS copies
    FROM shop_orders
    GROUP BY ALL
), split AS (
    SELECT *,
           regexp_extract(raw_quantity, '^[\x00-\x20\x7f]*([+-]?\d+)[\x00-\x20\x7f]*$', 1) AS digits,
           regexp_extract(
               raw_date,
               '(?s)^[\x00-\x20\x7f]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20\x7f]*$',
               ['y', 'm', 'd']) AS p
    FROM counted
)
SELECT * EXCLUDE (digits, p), TRY_CAST(digits AS INTEGER) AS quantity,
       TRY_CAST(nullif(nullif(p.y, ''), '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                || '-' || coalesce(nullif(p.d, ''), '1') AS DATE) AS order_date
FROM split
