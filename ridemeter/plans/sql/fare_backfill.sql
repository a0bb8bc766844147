SELECT arrival_id, event_time::DATE AS event_date, trip_id, driver_id, distance_km, fare_amount,
       predicted_fare, deviation
FROM scored_events
WHERE distance_km IS NOT NULL
