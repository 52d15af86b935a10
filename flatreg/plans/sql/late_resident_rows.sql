SELECT batch_id, ingested_at, city, district, user_national_id,
       CAST(floor((epoch_us(ingested_at) - (1790812800 + batch_id * 86400) * 1000000) / 1000000) AS BIGINT)
         AS late_by_seconds
FROM resident_batches
WHERE epoch_us(ingested_at) >= (1790812800 + batch_id * 86400) * 1000000
