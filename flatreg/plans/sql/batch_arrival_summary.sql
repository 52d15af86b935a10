SELECT batch_id, count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM resident_batches d WHERE d.batch_id = b.batch_id)) AS distinct_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) >= (1790812800 + batch_id * 86400) * 1000000) AS late_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM resident_batches b GROUP BY batch_id
