WITH pairs AS (
    SELECT hour(this.window_start) AS a, minute(this.window_start) AS b, this.avg_fare AS c, next.avg_fare AS y
    FROM history_windows AS this
    JOIN history_windows AS next ON next.window_start = this.window_start + INTERVAL 5 MINUTE
),
moments AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c, avg(y) AS mean_y,
           array_value(var_pop(a), covar_pop(a, b), covar_pop(a, c)) AS with_a,
           array_value(covar_pop(b, a), var_pop(b), covar_pop(b, c)) AS with_b,
           array_value(covar_pop(c, a), covar_pop(c, b), var_pop(c)) AS with_c,
           array_value(covar_pop(y, a), covar_pop(y, b), covar_pop(y, c)) AS with_y
    FROM pairs
)
-- Cramer's rule, with each determinant written as a triple product.
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, avg_fare,
       mean_y + (
           (hour(window_start) - mean_a) * array_dot_product(with_y, array_cross_product(with_b, with_c))
           + (minute(window_start) - mean_b) * array_dot_product(with_a, array_cross_product(with_y, with_c))
           + (avg_fare - mean_c) * array_dot_product(with_a, array_cross_product(with_b, with_y))
       ) / array_dot_product(with_a, array_cross_product(with_b, with_c)) AS predicted_next_avg_fare
FROM event_windows, moments
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events WHERE fare_amount IS NOT NULL)
