SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, rides, avg_fare,
       hour(window_start)::INTEGER AS hour_of_day, minute(window_start)::INTEGER AS minute_of_hour
FROM history_windows
