SELECT trip_id, raw.driver_id, distance_km, fare_amount, raw."timestamp" FROM history
