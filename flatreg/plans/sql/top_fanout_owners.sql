WITH r AS (SELECT user_national_id AS id, count(*) AS resident_rows FROM residents GROUP BY 1),
     d AS (SELECT owner_national_id AS id, count(*) AS n FROM dwellings WHERE owner_national_id IS NOT NULL GROUP BY 1),
     v AS (SELECT owner_national_id AS id, count(*) AS n FROM vehicles GROUP BY 1),
     f AS (SELECT r.id, r.resident_rows * coalesce(d.n, 0) * coalesce(v.n, 0) AS documents,
                  coalesce(d.n, 0) AS dwellings, coalesce(v.n, 0) AS vehicles
           FROM r LEFT JOIN d USING (id) LEFT JOIN v USING (id))
SELECT CAST(rank AS INT) AS rank, id AS owner_national_id, documents, dwellings, vehicles FROM (
  SELECT row_number() OVER (ORDER BY documents DESC, id ASC) AS rank, * FROM f) WHERE rank <= 20
