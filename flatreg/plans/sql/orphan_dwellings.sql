SELECT d.*, CASE WHEN d.owner_national_id IS NULL THEN 'null_owner' ELSE 'unknown_owner' END AS reason
FROM dwellings d
WHERE d.owner_national_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM residents r WHERE r.user_national_id = d.owner_national_id)
