SELECT window_start, window_end, count(*) AS rides, avg(fare_amount) AS avg_fare,
       hour(window_start)::INTEGER AS hour_of_day, minute(window_start)::INTEGER AS minute_of_hour,
       base_fare + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM windowed_events, trend_model
GROUP BY ALL
