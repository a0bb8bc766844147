WITH rides AS (
    SELECT *, residual > training_rmse AS is_over,
           row_number() OVER (PARTITION BY driver_id ORDER BY event_time, arrival_id)
           - row_number() OVER (PARTITION BY driver_id, is_over ORDER BY event_time, arrival_id) AS run
    FROM scored_events, training_error
    WHERE driver_id IS NOT NULL AND residual IS NOT NULL AND event_time IS NOT NULL
)
SELECT driver_id, first(arrival_id ORDER BY event_time, arrival_id) AS first_arrival_id,
       min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS rides, sum(residual) AS total_excess
FROM rides
WHERE is_over
GROUP BY driver_id, run
HAVING count(*) >= 3
