WITH docs AS (SELECT r.user_national_id AS id, r.city AS owner_city, r.district AS owner_district, dw.city, dw.district,
       ve.brand, ve.model, strftime(ve.production_year, '%Y') AS production_year, ve.licence_plate,
       (dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number) AS dwelling
FROM residents r
JOIN dwellings dw ON dw.owner_national_id = r.user_national_id
JOIN vehicles ve ON ve.owner_national_id = r.user_national_id),
long AS (UNPIVOT docs ON owner_city, owner_district, city, district, brand, model, production_year INTO NAME field VALUE value)
SELECT field, value, count(*) AS documents, count(DISTINCT id) AS owners,
       count(DISTINCT dwelling) AS dwellings, count(DISTINCT licence_plate) AS vehicles
FROM long GROUP BY field, value
