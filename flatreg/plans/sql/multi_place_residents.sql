SELECT user_national_id, count(DISTINCT (city, district)) AS places, count(DISTINCT city) AS cities
FROM residents GROUP BY 1 HAVING count(DISTINCT (city, district)) >= 2
