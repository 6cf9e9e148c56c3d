-- uses: backfill_run_dates, api_to_bronze, gold_oos, key_audit
WITH loads AS (
    SELECT table_name, load_date, bronze_rows, silver_rows
    FROM backfill_run_dates
    WHERE status = 'loaded'
    QUALIFY load_date = max(load_date) OVER (PARTITION BY table_name)
    UNION ALL
    SELECT 'oos', max(load_date), sum(records)::BIGINT, (SELECT count(*) FROM gold_oos)
    FROM api_to_bronze
    WHERE load_date = (SELECT max(load_date) FROM oos_responses)
)
SELECT table_name, load_date, coalesce(l.bronze_rows, 0) AS bronze_rows,
       coalesce(l.silver_rows, 0) AS silver_rows, coalesce(l.silver_rows, 0) AS gold_rows,
       sum(violations)::BIGINT AS key_violations, accepted
FROM key_audit
LEFT JOIN loads l USING (table_name)
GROUP BY ALL
