SELECT trip_id, driver_id, distance_km, fare_amount, event_time AS "timestamp" FROM events
