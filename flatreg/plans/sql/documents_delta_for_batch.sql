-- batch 45
WITH d AS (SELECT DISTINCT * FROM resident_batches),
kc AS (SELECT batch_id, city, district, user_national_id FROM d WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
       GROUP BY ALL HAVING count(*) >= 2),
acc AS (SELECT d.batch_id, d.city, d.district, d.user_national_id, d.user_name, d.postcode, d.user_address
        FROM d LEFT JOIN kc USING (batch_id, city, district, user_national_id)
        WHERE d.city IS NOT NULL AND d.district IS NOT NULL AND d.user_national_id IS NOT NULL
          AND kc.batch_id IS NULL),
v AS (SELECT CAST(0 AS BIGINT) AS batch_id, city, district, user_national_id, user_name, postcode, user_address
      FROM residents UNION ALL SELECT * FROM acc),
s0 AS (SELECT city, district, user_national_id, user_name, postcode, user_address FROM (
  SELECT *, row_number() OVER (PARTITION BY city, district, user_national_id ORDER BY batch_id DESC) AS rn
  FROM v WHERE batch_id <= 44) WHERE rn = 1),
s1 AS (SELECT city, district, user_national_id, user_name, postcode, user_address FROM (
  SELECT *, row_number() OVER (PARTITION BY city, district, user_national_id ORDER BY batch_id DESC) AS rn
  FROM v WHERE batch_id <= 45) WHERE rn = 1),
nb AS (SELECT * FROM acc WHERE batch_id = 45),
ch AS (SELECT nb.city, nb.district, nb.user_national_id, nb.user_name, nb.postcode, nb.user_address,
              s0.user_name AS o_user_name, s0.postcode AS o_postcode, s0.user_address AS o_user_address,
              CASE WHEN s0.user_national_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
       FROM nb LEFT JOIN s0 USING (city, district, user_national_id)
       WHERE s0.user_national_id IS NULL
          OR s0.user_name IS DISTINCT FROM nb.user_name
          OR s0.postcode IS DISTINCT FROM nb.postcode
          OR s0.user_address IS DISTINCT FROM nb.user_address),
newr AS (SELECT city, district, user_national_id, user_name, postcode, user_address FROM ch),
oldr AS (SELECT city, district, user_national_id, o_user_name AS user_name, o_postcode AS postcode,
                o_user_address AS user_address FROM ch WHERE change = 'updated')
SELECT *, 'added' AS change FROM (SELECT r.user_national_id AS owner_national_id,
       r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode,
       r.user_address AS owner_user_address,
       dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number,
       ve.licence_plate, ve.brand, ve.model, ve.production_year
FROM newr r
JOIN dwellings dw ON dw.owner_national_id = r.user_national_id
JOIN vehicles ve ON ve.owner_national_id = r.user_national_id)
UNION ALL
SELECT *, 'removed' AS change FROM (SELECT r.user_national_id AS owner_national_id,
       r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode,
       r.user_address AS owner_user_address,
       dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number,
       ve.licence_plate, ve.brand, ve.model, ve.production_year
FROM oldr r
JOIN dwellings dw ON dw.owner_national_id = r.user_national_id
JOIN vehicles ve ON ve.owner_national_id = r.user_national_id)
