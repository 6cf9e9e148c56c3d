-- uses: oos_history_merge
WITH steps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY product_id ORDER BY date) AS step FROM oos_history_merge
), numbered AS (
    SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY product_id ORDER BY date) AS spell FROM steps
)
SELECT product_id, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS spell_days,
       nullif(max(step), 1)::INTEGER AS days_since_previous
FROM numbered
GROUP BY product_id, spell
