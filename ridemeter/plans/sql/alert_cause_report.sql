SELECT received_at::DATE AS arrival_date,
       CASE WHEN fare_amount < 0 THEN 'refund' WHEN fare_amount = 0 THEN 'free_ride'
            WHEN distance_km <= 0 THEN 'no_distance' WHEN residual > 0 THEN 'overcharge'
            WHEN distance_km > 100 THEN 'distance_too_long' ELSE 'undercharge' END AS cause,
       count(*) AS alerts, count(DISTINCT driver_id) AS drivers, sum(residual) AS total_residual
FROM scored_events, training_error
WHERE deviation > 3 * training_rmse
GROUP BY ALL
