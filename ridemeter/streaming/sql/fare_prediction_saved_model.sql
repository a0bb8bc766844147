WITH model AS (
    SELECT saved_at, model_id, intercept, coefficients[1] AS slope FROM complete_saves WHERE model_name = 'fare'
    UNION ALL
    SELECT NULL, NULL, intercept, slope FROM fare_line
    ORDER BY saved_at DESC NULLS LAST, model_id DESC LIMIT 1
)
SELECT trip_id, driver_id, distance_km, fare_amount,
       intercept + slope * distance_km AS predicted_fare, abs(fare_amount - predicted_fare) AS deviation
FROM feed, model
WHERE distance_km IS NOT NULL
