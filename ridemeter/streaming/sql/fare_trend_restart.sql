SELECT window_start, window_end, avg_fare,
       base_fare + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS predicted_next_avg_fare
FROM delivered_windows, trend_model
