SELECT 'vehicle' AS feed, CAST(timezone('UTC', received_at) AS DATE) AS day,
       count(*) AS rows, count(DISTINCT intake_id) AS intake_ids
FROM vehicle_intake GROUP BY 2
UNION ALL
SELECT 'dwelling', CAST(timezone('UTC', received_at) AS DATE), count(*), count(DISTINCT intake_id)
FROM dwelling_intake GROUP BY 2
