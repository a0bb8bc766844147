SELECT trip_id, distance_km, fare_amount, abs(fare_amount - (intercept + slope * distance_km)) AS deviation
FROM history, fare_line
