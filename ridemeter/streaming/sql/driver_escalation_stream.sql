WITH rides AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start, residual > training_rmse AS is_dear
    FROM scored_events, training_error
    WHERE driver_id IS NOT NULL AND residual IS NOT NULL AND event_time IS NOT NULL
)
SELECT driver_id, hour_start, count(*) AS rides, count(*) FILTER (is_dear) AS overcharged,
       sum(residual) FILTER (is_dear) AS total_excess
FROM rides
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM rides)
GROUP BY driver_id, hour_start
HAVING overcharged >= 3 AND 2 * overcharged > count(*)
