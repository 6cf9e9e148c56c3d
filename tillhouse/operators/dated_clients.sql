-- The cleaned rows of every client dump.
SELECT load_date, id, trim(fullname, ' ') AS fullname, location_area_id
FROM (SELECT DISTINCT * FROM shop_clients WHERE fullname <> '')
