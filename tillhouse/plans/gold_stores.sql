SELECT DISTINCT store_id, location_area_id, store_type_id FROM shop_stores
WHERE load_date = (SELECT max(load_date) FROM shop_stores)
