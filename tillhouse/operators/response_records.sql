-- Every record of every out-of-stock response, as text.
WITH listed AS (
    SELECT response_id, load_date,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'OBJECT' THEN [body::JSON]
                WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS items
    FROM oos_responses
), objects AS (
    SELECT response_id, load_date, unnest(items) AS item
    FROM listed
    WHERE list_bool_and([coalesce(json_type(item) = 'OBJECT', false) FOR item IN items])
)
SELECT response_id, load_date, item ->> 'product_id' AS product_id, item ->> 'date' AS date
FROM objects
WHERE product_id IS NOT NULL OR date IS NOT NULL
