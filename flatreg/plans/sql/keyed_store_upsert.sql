WITH b AS (SELECT DISTINCT * FROM resident_batches WHERE batch_id = (SELECT max(batch_id) FROM resident_batches)),
accepted AS (SELECT city, district, user_national_id, user_name, postcode, user_address FROM b
             WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
             QUALIFY count(*) OVER (PARTITION BY city, district, user_national_id) = 1)
SELECT * FROM residents ANTI JOIN accepted USING (city, district, user_national_id)
UNION ALL SELECT * FROM accepted
