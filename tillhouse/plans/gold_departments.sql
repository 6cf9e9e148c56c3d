SELECT department_id, trim(department, ' ') AS department
FROM (SELECT DISTINCT * FROM shop_departments WHERE department <> '')
WHERE load_date = (SELECT max(load_date) FROM shop_departments)
