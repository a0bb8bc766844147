SELECT line_id, value, trip_id, driver_id, distance_km, fare_amount, "timestamp", is_object FROM feed
