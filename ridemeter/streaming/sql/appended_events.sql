SELECT arrival_id, received_at, trip_id, driver_id, distance_km, fare_amount, event_time FROM events
