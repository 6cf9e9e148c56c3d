-- uses: oos_history_merge, daily_units
WITH days_before AS (
    SELECT product_id, date AS out_date, date - unnest(range(1, 29))::INTEGER AS date
    FROM oos_history_merge
), base AS (
    SELECT product_id, out_date AS date, count(*) AS days, sum(units) AS units
    FROM (FROM days_before ANTI JOIN oos_history_merge USING (product_id, date)) b
    LEFT JOIN daily_units USING (product_id, date)
    WHERE b.date >= (SELECT min(load_date) FROM oos_responses)
    GROUP BY product_id, out_date
)
SELECT product_id, date, coalesce(d.units, 0) AS sold_units, coalesce(days, 0)::INTEGER AS base_days,
       coalesce(base.units, 0)::BIGINT AS base_units,
       if(days > 0, greatest(base_units / days - sold_units, 0), NULL) AS lost_units
FROM oos_history_merge
LEFT JOIN daily_units d USING (product_id, date)
LEFT JOIN base USING (product_id, date)
