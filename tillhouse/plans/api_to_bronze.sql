-- uses: response_records
SELECT response_id, load_date,
       CASE WHEN found > 0 THEN 'data'
            WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid'
            WHEN json(body)::TEXT = '[]' THEN 'empty'
            ELSE 'message' END AS status,
       coalesce(found, 0) AS records
FROM oos_responses
LEFT JOIN (SELECT response_id, count(*) AS found FROM response_records GROUP BY ALL) USING (response_id)
