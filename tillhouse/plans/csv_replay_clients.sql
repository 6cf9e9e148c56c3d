-- uses: replayed_records
SELECT load_date, TRY_CAST(digits['id'] AS BIGINT) AS id, trim(cells['fullname'], ' ') AS fullname,
       TRY_CAST(digits['location_area_id'] AS BIGINT) AS location_area_id, cells['remark'] AS remark
FROM replayed_records
WHERE table_name = 'clients' AND cells['fullname'] IS NOT NULL
