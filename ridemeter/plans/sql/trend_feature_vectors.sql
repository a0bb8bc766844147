SELECT window_start, unnest([0, 1]) AS feature_index,
       unnest([hour(window_start), minute(window_start)])::DOUBLE AS feature_value
FROM history_windows
