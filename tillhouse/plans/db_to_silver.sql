-- uses: db_to_bronze
SELECT * REPLACE (trim(c2, ' ') AS c2)
FROM (SELECT DISTINCT * FROM db_to_bronze WHERE c2 IS NOT NULL OR table_name = 'stores')
