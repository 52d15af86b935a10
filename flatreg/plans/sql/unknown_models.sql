WITH p AS (SELECT DISTINCT brand, unnest(models) AS model FROM car_models)
SELECT brand, model, count(*) AS vehicles FROM vehicles v
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.brand = v.brand AND p.model = v.model)
GROUP BY 1, 2
