WITH p AS (
  SELECT licence_plate, 1 AS v, 0 AS i FROM vehicles WHERE licence_plate IS NOT NULL
  UNION ALL
  SELECT licence_plate, 0, 1 FROM (SELECT DISTINCT * FROM vehicle_intake) WHERE licence_plate IS NOT NULL),
t AS (SELECT licence_plate, sum(v) AS v, sum(i) AS i FROM p GROUP BY licence_plate)
SELECT upper(regexp_replace(licence_plate, '\s', '', 'g')) AS normal_plate,
       count(*) AS variants, sum(v) AS vehicle_rows, sum(i) AS intake_rows
FROM t GROUP BY 1 HAVING count(*) >= 2
