WITH d AS (SELECT DISTINCT * FROM resident_batches),
kc AS (SELECT batch_id, city, district, user_national_id FROM d WHERE city IS NOT NULL AND district IS NOT NULL AND user_national_id IS NOT NULL
       GROUP BY ALL HAVING count(*) >= 2)
SELECT d.*, CASE WHEN d.city IS NULL OR d.district IS NULL OR d.user_national_id IS NULL THEN 'null_key'
                 ELSE 'key_conflict' END AS reason
FROM d LEFT JOIN kc USING (batch_id, city, district, user_national_id)
WHERE d.city IS NULL OR d.district IS NULL OR d.user_national_id IS NULL OR kc.batch_id IS NOT NULL
