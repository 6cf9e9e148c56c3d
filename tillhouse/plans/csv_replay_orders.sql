-- uses: replayed_records
WITH split AS (
    SELECT *, regexp_extract(
        cells['order_date'],
        '(?s)^[\x00-\x20\x7f]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20\x7f]*$',
        ['y', 'm', 'd']) AS p
    FROM replayed_records
    WHERE table_name = 'orders' AND cells['product_id'] IS NOT NULL
)
SELECT load_date, TRY_CAST(digits['order_id'] AS BIGINT) AS order_id,
       TRY_CAST(digits['product_id'] AS BIGINT) AS product_id,
       TRY_CAST(digits['client_id'] AS BIGINT) AS client_id,
       TRY_CAST(digits['store_id'] AS BIGINT) AS store_id,
       TRY_CAST(digits['quantity'] AS INTEGER) AS quantity,
       TRY_CAST(nullif(nullif(p.y, ''), '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                || '-' || coalesce(nullif(p.d, ''), '1') AS DATE) AS order_date,
       cells['till'] AS till
FROM split
