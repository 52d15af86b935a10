WITH d AS (SELECT DISTINCT * FROM resident_batches),
kc AS (SELECT batch_id, city, district, user_national_id FROM d WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
       GROUP BY ALL HAVING count(*) >= 2),
acc AS (SELECT d.batch_id, d.city, d.district, d.user_national_id, d.user_name, d.postcode, d.user_address
        FROM d LEFT JOIN kc USING (batch_id, city, district, user_national_id)
        WHERE d.city IS NOT NULL AND d.district IS NOT NULL AND d.user_national_id IS NOT NULL
          AND kc.batch_id IS NULL),
v AS (SELECT CAST(0 AS BIGINT) AS batch_id, city, district, user_national_id, user_name, postcode, user_address
      FROM residents UNION ALL SELECT * FROM acc),
s AS (SELECT city, district, user_national_id, user_name, postcode, user_address FROM (
  SELECT *, row_number() OVER (PARTITION BY city, district, user_national_id ORDER BY batch_id DESC) AS rn
  FROM v ) WHERE rn = 1),
vd AS (SELECT DISTINCT * FROM vehicle_intake),
vrep AS (SELECT licence_plate, count(*) AS n FROM vd WHERE licence_plate IS NOT NULL GROUP BY 1),
vr AS (
  SELECT intake_id, 'null_licence_plate' AS reason FROM vd WHERE licence_plate IS NULL
  UNION ALL SELECT intake_id, 'null_brand' FROM vd WHERE brand IS NULL
  UNION ALL SELECT intake_id, 'null_model' FROM vd WHERE model IS NULL
  UNION ALL SELECT intake_id, 'null_production_year' FROM vd WHERE production_year IS NULL
  UNION ALL SELECT intake_id, 'null_owner_national_id' FROM vd WHERE owner_national_id IS NULL
  UNION ALL SELECT intake_id, 'long_licence_plate' FROM vd WHERE length(licence_plate) > 255
  UNION ALL SELECT intake_id, 'long_brand' FROM vd WHERE length(brand) > 255
  UNION ALL SELECT intake_id, 'long_model' FROM vd WHERE length(model) > 255
  UNION ALL SELECT intake_id, 'plate_exists' FROM vd WHERE licence_plate IN (SELECT licence_plate FROM vehicles)
  UNION ALL SELECT intake_id, 'plate_repeated' FROM vd JOIN vrep USING (licence_plate) WHERE vrep.n >= 2),
vacc AS (SELECT licence_plate, brand, model, production_year, owner_national_id FROM vd
         WHERE intake_id NOT IN (SELECT intake_id FROM vr)),
vehicles_after AS (SELECT * FROM vehicles UNION ALL SELECT * FROM vacc),
dd AS (SELECT DISTINCT * FROM dwelling_intake),
drep AS (SELECT city, district, street, building_number, apartment_number, count(*) AS n FROM dd WHERE city IS NOT NULL AND district IS NOT NULL AND street IS NOT NULL AND building_number IS NOT NULL AND apartment_number IS NOT NULL GROUP BY ALL),
dk AS (SELECT DISTINCT city, district, street, building_number, apartment_number FROM dwellings),
dr AS (
  SELECT intake_id, 'null_city' AS reason FROM dd WHERE city IS NULL
  UNION ALL SELECT intake_id, 'null_district' FROM dd WHERE district IS NULL
  UNION ALL SELECT intake_id, 'null_street' FROM dd WHERE street IS NULL
  UNION ALL SELECT intake_id, 'null_building_number' FROM dd WHERE building_number IS NULL
  UNION ALL SELECT intake_id, 'null_apartment_number' FROM dd WHERE apartment_number IS NULL
  UNION ALL SELECT intake_id, 'key_exists' FROM dd JOIN dk USING (city, district, street, building_number, apartment_number)
  UNION ALL SELECT intake_id, 'key_repeated' FROM dd JOIN drep USING (city, district, street, building_number, apartment_number) WHERE drep.n >= 2),
dacc AS (SELECT city, district, street, building_number, apartment_number, owner_national_id FROM dd WHERE intake_id NOT IN (SELECT intake_id FROM dr)),
dwellings_after AS (SELECT * FROM dwellings UNION ALL SELECT * FROM dacc)
SELECT r.user_national_id AS owner_national_id,
       r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode,
       r.user_address AS owner_user_address,
       dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number,
       ve.licence_plate, ve.brand, ve.model, ve.production_year
FROM s r
JOIN dwellings_after dw ON dw.owner_national_id = r.user_national_id
JOIN vehicles_after ve ON ve.owner_national_id = r.user_national_id
