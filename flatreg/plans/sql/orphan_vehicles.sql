SELECT * FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM residents r WHERE r.user_national_id = v.owner_national_id)
