-- uses: api_to_bronze
WITH calendar AS (
    SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM oos_responses
)
SELECT load_date, count(response_id) AS responses,
       count(*) FILTER (r.status IN ('message', 'invalid')) AS bad_responses,
       coalesce(sum(r.records), 0)::BIGINT AS records,
       CASE WHEN responses = 0 THEN 'missing' WHEN sum(r.records) = 0 THEN 'no_data'
            ELSE 'ok' END AS status
FROM calendar
LEFT JOIN api_to_bronze r USING (load_date)
GROUP BY load_date
