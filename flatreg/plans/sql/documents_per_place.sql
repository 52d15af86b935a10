SELECT r.city AS owner_city, r.district AS owner_district, count(*) AS documents,
       count(DISTINCT r.user_national_id) AS owners
FROM residents r
JOIN dwellings d ON d.owner_national_id = r.user_national_id
JOIN vehicles v ON v.owner_national_id = r.user_national_id
GROUP BY 1, 2
