WITH saved AS (
    SELECT * FROM complete_saves WHERE model_name = 'fare' ORDER BY saved_at DESC, model_id DESC LIMIT 1
),
rides AS (
    SELECT event_time, date_trunc('hour', event_time) AS hour_start, deviation AS candidate_error,
           abs(fare_amount - (intercept + coefficients[1] * distance_km)) AS current_error
    FROM scored_events LEFT JOIN saved ON true
    WHERE deviation IS NOT NULL AND event_time IS NOT NULL
)
SELECT hour_start, count(*) AS rides, avg(current_error) AS current_mae, avg(candidate_error) AS candidate_mae,
       count(*) FILTER (candidate_error < current_error) AS candidate_closer
FROM rides
WHERE hour_start + INTERVAL 1 HOUR <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM rides)
GROUP BY hour_start
