WITH rides AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY driver_id ORDER BY event_time, arrival_id)
                           + INTERVAL 60 MINUTE AS after_pause
    FROM scored_events WHERE driver_id IS NOT NULL AND event_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY driver_id ORDER BY event_time, arrival_id) AS shift
    FROM rides
)
SELECT driver_id, min(event_time) AS first_ride, max(event_time) AS last_ride, count(*) AS rides,
       coalesce(sum(fare_amount), 0) AS total_fare, coalesce(sum(residual), 0) AS total_excess
FROM numbered
GROUP BY driver_id, shift
HAVING last_ride <= (SELECT max(event_time) - INTERVAL 61 MINUTE FROM rides)
