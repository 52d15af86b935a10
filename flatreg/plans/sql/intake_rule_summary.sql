WITH v AS (SELECT DISTINCT * FROM vehicle_intake),
     d AS (SELECT DISTINCT * FROM dwelling_intake),
     b AS (SELECT DISTINCT * FROM resident_batches),
     hits AS (
  SELECT 'vehicle_intake' AS table_name, 'licence_plate' AS column_name, 'null' AS rule FROM v WHERE licence_plate IS NULL
  UNION ALL SELECT 'vehicle_intake', 'brand', 'null' FROM v WHERE brand IS NULL
  UNION ALL SELECT 'vehicle_intake', 'model', 'null' FROM v WHERE model IS NULL
  UNION ALL SELECT 'vehicle_intake', 'production_year', 'null' FROM v WHERE production_year IS NULL
  UNION ALL SELECT 'vehicle_intake', 'owner_national_id', 'null' FROM v WHERE owner_national_id IS NULL
  UNION ALL SELECT 'vehicle_intake', 'licence_plate', 'too_long' FROM v WHERE length(licence_plate) > 255
  UNION ALL SELECT 'vehicle_intake', 'brand', 'too_long' FROM v WHERE length(brand) > 255
  UNION ALL SELECT 'vehicle_intake', 'model', 'too_long' FROM v WHERE length(model) > 255
  UNION ALL SELECT 'dwelling_intake', 'city', 'null' FROM d WHERE city IS NULL
  UNION ALL SELECT 'dwelling_intake', 'district', 'null' FROM d WHERE district IS NULL
  UNION ALL SELECT 'dwelling_intake', 'street', 'null' FROM d WHERE street IS NULL
  UNION ALL SELECT 'dwelling_intake', 'building_number', 'null' FROM d WHERE building_number IS NULL
  UNION ALL SELECT 'dwelling_intake', 'apartment_number', 'null' FROM d WHERE apartment_number IS NULL
  UNION ALL SELECT 'resident_batches', 'city', 'null' FROM b WHERE city IS NULL
  UNION ALL SELECT 'resident_batches', 'district', 'null' FROM b WHERE district IS NULL
  UNION ALL SELECT 'resident_batches', 'user_national_id', 'null' FROM b WHERE user_national_id IS NULL)
SELECT table_name, column_name, rule, count(*) AS rows FROM hits GROUP BY ALL
