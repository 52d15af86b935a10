-- Owner rows renamed for joining.
SELECT user_national_id AS owner_national_id, city AS owner_city, district AS owner_district,
       user_name AS owner_user_name, postcode AS owner_postcode, user_address AS owner_user_address
FROM residents
