SELECT nullif(trip_id, '') AS trip_id, nullif(driver_id, '') AS driver_id, nullif(distance_km, '') AS distance_km,
       nullif(fare_amount, '') AS fare_amount, nullif("timestamp", '') AS "timestamp"
FROM ride_history
