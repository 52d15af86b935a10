WITH per_row AS (
  SELECT batch_id, ingested_at, city, district, user_national_id, user_name, postcode, user_address,
         count(*) AS n
  FROM resident_batches
  WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
  GROUP BY ALL)
SELECT batch_id, city, district, user_national_id, count(*) AS distinct_rows, sum(n) AS copies
FROM per_row GROUP BY batch_id, city, district, user_national_id HAVING count(*) >= 2
