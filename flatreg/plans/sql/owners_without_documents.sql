WITH d AS (SELECT owner_national_id AS id, count(*) AS n FROM dwellings WHERE owner_national_id IS NOT NULL GROUP BY 1),
     v AS (SELECT owner_national_id AS id, count(*) AS n FROM vehicles GROUP BY 1),
     j AS (SELECT r.city, r.district, r.user_national_id, coalesce(d.n, 0) AS dwellings, coalesce(v.n, 0) AS vehicles
           FROM residents r LEFT JOIN d ON d.id = r.user_national_id LEFT JOIN v ON v.id = r.user_national_id)
SELECT city, district, user_national_id,
       CASE WHEN dwellings = 0 AND vehicles = 0 THEN 'no_dwelling_no_vehicle'
            WHEN dwellings = 0 THEN 'no_dwelling' ELSE 'no_vehicle' END AS reason,
       dwellings, vehicles
FROM j WHERE dwellings = 0 OR vehicles = 0
