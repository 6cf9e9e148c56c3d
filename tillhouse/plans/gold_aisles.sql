SELECT aisle_id, trim(aisle, ' ') AS aisle
FROM (SELECT DISTINCT * FROM shop_aisles WHERE aisle <> '')
WHERE load_date = (SELECT max(load_date) FROM shop_aisles)
