SELECT area_id, trim(area, ' ') AS area
FROM (SELECT DISTINCT * FROM shop_location_areas WHERE area <> '')
WHERE load_date = (SELECT max(load_date) FROM shop_location_areas)
