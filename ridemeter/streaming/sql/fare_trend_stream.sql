SELECT window_start, window_end, avg(fare_amount) AS avg_fare,
       base_fare + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM windowed_feed, trend_model
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM feed)
GROUP BY ALL
