SELECT window_start, window_end, rides, avg_fare FROM delivered_windows
