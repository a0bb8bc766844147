SELECT arrival_id, model_id, intercept + coefficients[1] * distance_km AS predicted_fare,
       abs(fare_amount - predicted_fare) AS deviation
FROM events
LEFT JOIN (SELECT * FROM complete_saves WHERE model_name = 'fare') ON saved_at <= received_at
WHERE distance_km IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY arrival_id ORDER BY saved_at DESC, model_id DESC) = 1
