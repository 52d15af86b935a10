WITH p AS (SELECT DISTINCT city_name AS city, unnest(districts) AS district FROM places),
c AS (SELECT lower(regexp_replace(city, '^\s+|\s+$', '', 'g')) AS nc,
             lower(regexp_replace(district, '^\s+|\s+$', '', 'g')) AS nd,
             min(city) AS canonical_city, min(district) AS canonical_district FROM p GROUP BY 1, 2),
u AS (SELECT 'residents' AS source, city, district, count(*) AS rows FROM residents GROUP BY 2, 3
      UNION ALL
      SELECT 'dwellings', city, district, count(*) FROM dwellings GROUP BY 2, 3)
SELECT u.source, u.city, u.district, c.canonical_city, c.canonical_district, u.rows
FROM u LEFT JOIN c ON c.nc = lower(regexp_replace(u.city, '^\s+|\s+$', '', 'g'))
                  AND c.nd = lower(regexp_replace(u.district, '^\s+|\s+$', '', 'g'))
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.city = u.city AND p.district = u.district)
