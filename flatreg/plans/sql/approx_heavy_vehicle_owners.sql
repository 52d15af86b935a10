SELECT owner_national_id, count(*) / (SELECT count(*) FROM vehicles) AS share_estimate
FROM vehicles GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM vehicles)
