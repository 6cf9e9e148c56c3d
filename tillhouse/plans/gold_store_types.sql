SELECT store_type_id, trim(type, ' ') AS type
FROM (SELECT DISTINCT * FROM shop_store_types WHERE type <> '')
WHERE load_date = (SELECT max(load_date) FROM shop_store_types)
