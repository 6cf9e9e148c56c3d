-- uses: gold_orders
WITH weeks AS (
    SELECT client_id, date_trunc('week', order_date)::DATE AS week
    FROM gold_orders
    WHERE client_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
    SELECT client_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_clients
    FROM weeks
    GROUP BY client_id
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset,
       count(DISTINCT client_id) AS active_clients, cohort_clients,
       active_clients / cohort_clients AS retention
FROM weeks
JOIN cohorts USING (client_id)
GROUP BY cohort_week, week, cohort_clients
