WITH rides AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start
    FROM scored_events WHERE residual IS NOT NULL AND event_time IS NOT NULL
),
levels AS (
    SELECT window_start,
           CASE WHEN sum(predicted_fare) > 0 THEN sum(fare_amount) / sum(predicted_fare) ELSE 1 END AS price_level
    FROM rides GROUP BY window_start
)
SELECT arrival_id, window_start, price_level, predicted_fare * price_level AS adjusted_fare,
       abs(fare_amount - adjusted_fare) AS adjusted_deviation
FROM rides JOIN levels USING (window_start)
WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM rides)
