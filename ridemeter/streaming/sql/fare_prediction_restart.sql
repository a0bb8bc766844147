SELECT line_id, trip_id, driver_id, distance_km, fare_amount, predicted_fare, deviation FROM scored_feed
