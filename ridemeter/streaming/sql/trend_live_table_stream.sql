SELECT window_start, window_end, count(*) AS rides, avg(fare_amount) AS avg_fare,
       base_fare + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare,
       window_end <= closing AS is_closed
FROM windowed_feed, trend_model, (SELECT max(event_time) - INTERVAL 1 MINUTE AS closing FROM feed)
GROUP BY ALL
