SELECT city, district, user_national_id, postcode FROM residents
WHERE postcode IS NOT NULL AND NOT regexp_full_match(postcode, '[0-9]{5}')
