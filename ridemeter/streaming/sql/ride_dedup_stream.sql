SELECT trip_id, driver_id, distance_km, fare_amount, event_time, predicted_fare, deviation
FROM scored_feed
QUALIFY trip_id IS NULL OR event_time IS NULL
     OR row_number() OVER (PARTITION BY trip_id, driver_id, distance_km, fare_amount, event_time) = 1
