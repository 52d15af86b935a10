SELECT CAST(dense_rank() OVER (ORDER BY encode(brand)) - 1 AS INT) AS brand_position,
       brand, CAST(u.pos - 1 AS INT) AS model_position, u.model, CAST(len(models) AS INT) AS model_count
FROM car_models, LATERAL (SELECT unnest(models) AS model, generate_subscripts(models, 1) AS pos) u
