SELECT city, district, user_national_id, count(*) AS rows
FROM residents GROUP BY city, district, user_national_id HAVING count(*) > 1
