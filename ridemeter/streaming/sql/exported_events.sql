SELECT trip_id, driver_id, distance_km, fare_amount, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS time_text
FROM events
