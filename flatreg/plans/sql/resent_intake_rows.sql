SELECT 'vehicle' AS feed, intake_id, count(*) AS copies, min(received_at) AS first_received_at
FROM vehicle_intake GROUP BY intake_id HAVING count(*) >= 2
UNION ALL
SELECT 'dwelling', intake_id, count(*), min(received_at)
FROM dwelling_intake GROUP BY intake_id HAVING count(*) >= 2
