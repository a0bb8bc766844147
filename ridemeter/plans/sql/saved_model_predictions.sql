SELECT arrival_id, distance_km, intercept + coefficients[1] * distance_km AS predicted_fare
FROM events
LEFT JOIN (SELECT * FROM complete_saves WHERE model_name = 'fare' ORDER BY saved_at DESC, model_id DESC LIMIT 1) ON true
WHERE distance_km IS NOT NULL
