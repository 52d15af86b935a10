WITH versions AS (
WITH d AS (SELECT DISTINCT * FROM resident_batches),
kc AS (SELECT batch_id, city, district, user_national_id FROM d WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
       GROUP BY ALL HAVING count(*) >= 2),
acc AS (SELECT d.batch_id, d.city, d.district, d.user_national_id, d.user_name, d.postcode, d.user_address
        FROM d LEFT JOIN kc USING (batch_id, city, district, user_national_id)
        WHERE d.city IS NOT NULL AND d.district IS NOT NULL AND d.user_national_id IS NOT NULL
          AND kc.batch_id IS NULL),
v AS (SELECT CAST(0 AS BIGINT) AS batch_id, city, district, user_national_id, user_name, postcode, user_address
      FROM residents UNION ALL SELECT * FROM acc),
l AS (SELECT *, lag(user_name) OVER w AS pn, lag(postcode) OVER w AS pp, lag(user_address) OVER w AS pa,
             row_number() OVER w AS rn
      FROM v WINDOW w AS (PARTITION BY city, district, user_national_id ORDER BY batch_id)),
s AS (SELECT * FROM l WHERE rn = 1 OR pn IS DISTINCT FROM user_name OR pp IS DISTINCT FROM postcode
                         OR pa IS DISTINCT FROM user_address)
SELECT city, district, user_national_id, user_name, postcode, user_address, batch_id AS valid_from_batch,
       lead(batch_id) OVER (PARTITION BY city, district, user_national_id ORDER BY batch_id) AS valid_to_batch
FROM s),
vd AS (SELECT *, received_at::DATE AS day FROM (SELECT DISTINCT * FROM vehicle_intake)),
-- rows of one day that share a key reject each other, and of the days that are left the first wins
vn AS (SELECT *, count(*) OVER (PARTITION BY day, licence_plate) AS n FROM vd WHERE licence_plate IS NOT NULL),
vok AS (SELECT * FROM vn ANTI JOIN vehicles USING (licence_plate) WHERE n = 1 AND brand IS NOT NULL AND model IS NOT NULL AND production_year IS NOT NULL AND owner_national_id IS NOT NULL
        AND length(licence_plate) <= 255 AND length(brand) <= 255 AND length(model) <= 255),
vfirst AS (SELECT licence_plate, brand, model, production_year, owner_national_id, day FROM vok QUALIFY row_number() OVER (PARTITION BY licence_plate ORDER BY day) = 1),
dw_d AS (SELECT *, received_at::DATE AS day FROM (SELECT DISTINCT * FROM dwelling_intake)),
-- rows of one day that share a key reject each other, and of the days that are left the first wins
dn AS (SELECT *, count(*) OVER (PARTITION BY day, city, district, street, building_number, apartment_number) AS n FROM dw_d WHERE city IS NOT NULL AND district IS NOT NULL AND street IS NOT NULL AND building_number IS NOT NULL AND apartment_number IS NOT NULL),
dok AS (SELECT * FROM dn ANTI JOIN dwellings USING (city, district, street, building_number, apartment_number) WHERE n = 1 AND true),
dfirst AS (SELECT city, district, street, building_number, apartment_number, owner_national_id, day FROM dok QUALIFY row_number() OVER (PARTITION BY city, district, street, building_number, apartment_number ORDER BY day) = 1),
starts AS (SELECT DATE '2026-09-30' AS day_0),
v_all AS (SELECT *, 0 AS start FROM vehicles UNION ALL SELECT * EXCLUDE (day, day_0), date_diff('day', day_0, day) FROM vfirst, starts),
d_all AS (SELECT *, 0 AS start FROM dwellings UNION ALL SELECT * EXCLUDE (day, day_0), date_diff('day', day_0, day) FROM dfirst, starts)
SELECT r.user_national_id AS owner_national_id, r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode, r.user_address AS owner_user_address,
       dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number,
       ve.licence_plate, ve.brand, ve.model, ve.production_year,
       greatest(r.valid_from_batch, dw.start, ve.start) AS first_day, r.valid_to_batch AS end_day
FROM versions r
JOIN d_all dw ON dw.owner_national_id = r.user_national_id
JOIN v_all ve ON ve.owner_national_id = r.user_national_id
WHERE r.valid_to_batch IS NULL OR greatest(r.valid_from_batch, dw.start, ve.start) < r.valid_to_batch
