WITH rides AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start
    FROM scored_events WHERE residual IS NOT NULL AND event_time IS NOT NULL
)
SELECT hour_start, count(*) AS rides, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS hour_rmse,
       hour_rmse > 1.25 * any_value(training_rmse) AS degraded
FROM rides, training_error
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM rides)
GROUP BY hour_start
