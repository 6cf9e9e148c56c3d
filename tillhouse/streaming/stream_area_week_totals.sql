-- uses: dated_lines, unique_stores
SELECT load_date, date_trunc('week', order_date)::DATE AS week_start, location_area_id,
       count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM dated_lines
LEFT JOIN unique_stores USING (store_id)
WHERE order_date IS NOT NULL
GROUP BY ALL
