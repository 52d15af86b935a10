WITH p AS (SELECT DISTINCT city_name AS parent, unnest(districts) AS child FROM places),
m AS (SELECT DISTINCT brand AS parent, unnest(models) AS child FROM car_models),
r AS (SELECT city AS parent, district AS child, count(*) AS n FROM residents GROUP BY 1, 2),
d AS (SELECT city AS parent, district AS child, count(*) AS n FROM dwellings GROUP BY 1, 2),
v AS (SELECT brand AS parent, model AS child, count(*) AS n FROM vehicles GROUP BY 1, 2)
SELECT 'place' AS kind, p.parent, p.child, coalesce(r.n, 0) AS residents, coalesce(d.n, 0) AS dwellings,
       CAST(0 AS BIGINT) AS vehicles
FROM p LEFT JOIN r USING (parent, child) LEFT JOIN d USING (parent, child)
UNION ALL
SELECT 'model', m.parent, m.child, 0, 0, coalesce(v.n, 0)
FROM m LEFT JOIN v USING (parent, child)
