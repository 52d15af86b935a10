WITH vr AS (SELECT * FROM migration_requests
       WHERE (write_mode IS NULL OR lower(write_mode) IN ('overwrite', 'append', 'ignore', 'error', 'errorifexists'))
         AND (batch_entries IS NULL OR batch_entries >= 1)
         AND (batch_bytes IS NULL OR regexp_full_match(batch_bytes, '\s*[0-9]+ ?(b|kb|mb|gb)\s*', 'i'))),
pl AS (SELECT city, district, count(*) AS owner_rows FROM residents GROUP BY 1, 2)
SELECT vr.request_id, pl.city, pl.district, pl.owner_rows FROM vr JOIN pl
  ON (vr.city_names IS NULL OR list_contains(string_split(vr.city_names, ','), pl.city))
 AND (vr.district_names IS NULL OR list_contains(string_split(vr.district_names, ','), pl.district))
