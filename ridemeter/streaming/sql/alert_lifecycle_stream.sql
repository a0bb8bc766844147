WITH deliveries AS (
    SELECT arrival_id, trip_id, fare_amount, deviation, deviation > 3 * training_rmse AS anomalous,
           coalesce(lag(deviation) OVER trip > 3 * training_rmse, false) AS was_open,
           distance_km <> lag(distance_km) OVER trip OR fare_amount <> lag(fare_amount) OVER trip AS differs
    FROM scored_events, training_error
    WHERE trip_id IS NOT NULL AND deviation IS NOT NULL
    WINDOW trip AS (PARTITION BY trip_id ORDER BY received_at, arrival_id)
)
SELECT arrival_id, trip_id,
       CASE WHEN NOT was_open THEN 'raised' WHEN anomalous THEN 'revised' ELSE 'withdrawn' END AS action,
       fare_amount, deviation
FROM deliveries
WHERE anomalous <> was_open OR (anomalous AND differs)
