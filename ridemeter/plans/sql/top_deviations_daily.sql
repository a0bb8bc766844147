SELECT event_time::DATE AS event_date,
       row_number() OVER (PARTITION BY event_date ORDER BY deviation DESC, arrival_id)::INTEGER AS deviation_rank,
       arrival_id, trip_id, driver_id, distance_km, fare_amount, predicted_fare, deviation
FROM scored_events
WHERE deviation IS NOT NULL AND event_time IS NOT NULL
QUALIFY deviation_rank <= 20
