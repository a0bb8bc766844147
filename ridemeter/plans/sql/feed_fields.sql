SELECT trip_id, driver_id, distance_km, fare_amount, "timestamp" FROM feed
