-- uses: dated_clients
WITH appearances AS (
    SELECT *, lag(id) OVER in_time IS NOT NULL AND (
               fullname <> lag(fullname) OVER in_time
               OR location_area_id IS DISTINCT FROM lag(location_area_id) OVER in_time) AS changed
    FROM (SELECT DISTINCT ON (load_date, id) * FROM dated_clients WHERE id IS NOT NULL ORDER BY ALL)
    WINDOW in_time AS (PARTITION BY id ORDER BY load_date)
)
SELECT id, last(fullname ORDER BY load_date) AS fullname,
       last(location_area_id ORDER BY load_date) AS location_area_id,
       min(load_date) AS first_seen, max(load_date) AS last_seen,
       count(*) FILTER (changed) AS change_count,
       max(load_date) = (SELECT max(load_date) FROM shop_clients) AS is_active
FROM appearances
GROUP BY id
