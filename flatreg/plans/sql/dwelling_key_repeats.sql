WITH d AS (SELECT DISTINCT * FROM dwelling_intake
           WHERE city IS NOT NULL AND district IS NOT NULL AND street IS NOT NULL
             AND building_number IS NOT NULL AND apartment_number IS NOT NULL),
     c AS (SELECT city, district, street, building_number, apartment_number, count(*) AS intake_rows
           FROM d GROUP BY ALL),
     k AS (SELECT DISTINCT city, district, street, building_number, apartment_number FROM dwellings)
SELECT c.*, k.city IS NOT NULL AS in_dwellings
FROM c LEFT JOIN k USING (city, district, street, building_number, apartment_number)
WHERE c.intake_rows >= 2 OR k.city IS NOT NULL
