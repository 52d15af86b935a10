WITH d AS (SELECT DISTINCT * FROM vehicle_intake WHERE licence_plate IS NOT NULL),
     c AS (SELECT licence_plate, count(*) AS intake_rows FROM d GROUP BY licence_plate)
SELECT c.licence_plate, c.intake_rows,
       EXISTS (SELECT 1 FROM vehicles v WHERE v.licence_plate = c.licence_plate) AS in_vehicles
FROM c
WHERE c.intake_rows >= 2 OR EXISTS (SELECT 1 FROM vehicles v WHERE v.licence_plate = c.licence_plate)
