SELECT line_id, trip_id, driver_id, distance_km, fare_amount, predicted_fare, deviation,
       CASE WHEN fare_amount > predicted_fare THEN 'over' ELSE 'under' END AS direction
FROM scored_feed, training_error
WHERE deviation > 3 * training_rmse
