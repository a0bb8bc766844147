SELECT driver_id, count(*) AS rides, avg(residual) AS mean_residual, avg(deviation) AS mean_deviation,
       median(deviation) AS median_deviation,
       count(*) FILTER (residual > 3 * training_rmse) AS over_rides,
       count(*) FILTER (residual < -3 * training_rmse) AS under_rides,
       (over_rides + under_rides) / rides AS anomaly_share
FROM scored_events, training_error
WHERE driver_id IS NOT NULL AND residual IS NOT NULL
GROUP BY driver_id
