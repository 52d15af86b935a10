-- Unfiltered owner x dwelling x vehicle documents.
SELECT r.user_national_id AS owner_national_id,
       r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode,
       r.user_address AS owner_user_address,
       d.city, d.district, d.street, d.building_number, d.apartment_number,
       v.licence_plate, v.brand, v.model, v.production_year
FROM residents r
JOIN dwellings d ON d.owner_national_id = r.user_national_id
JOIN vehicles v ON v.owner_national_id = r.user_national_id
