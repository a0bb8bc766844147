WITH model AS (
    SELECT saved_at, model_id, intercept, coefficients FROM complete_saves WHERE model_name = 'trend'
    UNION ALL
    SELECT NULL, NULL, base_fare, [hour_coef, minute_coef] FROM trend_model
    ORDER BY saved_at DESC NULLS LAST, model_id DESC LIMIT 1
)
SELECT window_start, window_end, avg(fare_amount) AS avg_fare,
       intercept + coefficients[1] * hour(window_start) + coefficients[2] * minute(window_start)
           AS predicted_next_avg_fare
FROM windowed_feed, model
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM feed)
GROUP BY ALL
