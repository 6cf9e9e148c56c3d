-- The distinct out-of-stock records of every load, with both their raw and typed values.
-- uses: api_to_silver
WITH split AS (
    SELECT load_date, product_id AS raw_product, date AS raw_date,
           regexp_extract(product_id, '^[\x00-\x20\x7f]*([+-]?\d+)[\x00-\x20\x7f]*$', 1) AS digits,
           regexp_extract(
               date,
               '(?s)^[\x00-\x20\x7f]*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?[\x00-\x20\x7f]*$',
               ['y', 'm', 'd']) AS p
    FROM api_to_silver
)
SELECT load_date, raw_product, raw_date, TRY_CAST(digits AS BIGINT) AS product_id,
       TRY_CAST(nullif(nullif(p.y, ''), '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                || '-' || coalesce(nullif(p.d, ''), '1') AS DATE) AS date
FROM split
