SELECT CAST(dense_rank() OVER (ORDER BY encode(city_name)) - 1 AS INT) AS city_position,
       city_name, CAST(u.pos - 1 AS INT) AS district_position, u.district,
       CAST(len(districts) AS INT) AS district_count
FROM places, LATERAL (SELECT unnest(districts) AS district, generate_subscripts(districts, 1) AS pos) u
