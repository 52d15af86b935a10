WITH vr AS (SELECT * FROM migration_requests
       WHERE (write_mode IS NULL OR lower(write_mode) IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists'))
         AND (batch_entries IS NULL OR batch_entries >= 1)
         AND (batch_bytes IS NULL OR regexp_full_match(batch_bytes, '\s*[0-9]+ ?(b|kb|mb|gb)\s*', 'i'))),
docs AS (SELECT r.user_national_id AS owner_national_id,
       r.city AS owner_city, r.district AS owner_district,
       r.user_name AS owner_user_name, r.postcode AS owner_postcode,
       r.user_address AS owner_user_address,
       dw.city, dw.district, dw.street, dw.building_number, dw.apartment_number,
       ve.licence_plate, ve.brand, ve.model, ve.production_year
FROM residents r
JOIN dwellings dw ON dw.owner_national_id = r.user_national_id
JOIN vehicles ve ON ve.owner_national_id = r.user_national_id),
rd AS (SELECT vr.request_id, docs.* FROM vr JOIN docs
       ON (vr.city_names IS NULL OR list_contains(string_split(vr.city_names, ','), docs.owner_city))
      AND (vr.district_names IS NULL OR list_contains(string_split(vr.district_names, ','), docs.owner_district)))
SELECT vr.request_id, CAST((SELECT count(*) FROM rd WHERE rd.request_id = vr.request_id) AS DOUBLE) AS documents_estimate
FROM vr
