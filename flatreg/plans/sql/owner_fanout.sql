WITH r AS (SELECT user_national_id AS id, count(*) AS resident_rows FROM residents GROUP BY 1),
     d AS (SELECT owner_national_id AS id, count(*) AS n FROM dwellings WHERE owner_national_id IS NOT NULL GROUP BY 1),
     v AS (SELECT owner_national_id AS id, count(*) AS n FROM vehicles GROUP BY 1)
SELECT r.id AS owner_national_id, r.resident_rows,
       coalesce(d.n, 0) AS dwellings, coalesce(v.n, 0) AS vehicles,
       r.resident_rows * coalesce(d.n, 0) * coalesce(v.n, 0) AS documents
FROM r LEFT JOIN d USING (id) LEFT JOIN v USING (id)
