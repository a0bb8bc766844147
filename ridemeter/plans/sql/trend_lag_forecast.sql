WITH hours AS (
    SELECT source, date_trunc('hour', event_time) AS hour_start, avg(fare_amount) AS avg_fare
    FROM (
        SELECT 'history' AS source, event_time, fare_amount FROM history
        UNION ALL
        SELECT 'events', event_time, fare_amount FROM events
    )
    WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL
    GROUP BY ALL
),
usable AS (
    SELECT y.source, y.hour_start, y.avg_fare AS y, a.avg_fare AS a, b.avg_fare AS b, c.avg_fare AS c
    FROM hours AS y
    JOIN hours AS a ON a.source = y.source AND a.hour_start = y.hour_start - INTERVAL 1 HOUR
    JOIN hours AS b ON b.source = y.source AND b.hour_start = y.hour_start - INTERVAL 2 HOUR
    JOIN hours AS c ON c.source = y.source AND c.hour_start = y.hour_start - INTERVAL 24 HOUR
),
moments AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(c) AS mean_c, avg(y) AS mean_y,
           array_value(var_pop(a), covar_pop(a, b), covar_pop(a, c)) AS with_a,
           array_value(covar_pop(b, a), var_pop(b), covar_pop(b, c)) AS with_b,
           array_value(covar_pop(c, a), covar_pop(c, b), var_pop(c)) AS with_c,
           array_value(covar_pop(y, a), covar_pop(y, b), covar_pop(y, c)) AS with_y
    FROM usable WHERE source = 'history'
    HAVING count(*) > 3
),
unique_fit AS (
    SELECT *, array_dot_product(with_a, array_cross_product(with_b, with_c)) AS determinant
    FROM moments WHERE determinant > 1e-12 * with_a[1] * with_b[2] * with_c[3]
)
-- Cramer's rule, with each determinant written as a triple product.
SELECT hour_start, y AS avg_fare,
       mean_y + (
           (a - mean_a) * array_dot_product(with_y, array_cross_product(with_b, with_c))
           + (b - mean_b) * array_dot_product(with_a, array_cross_product(with_y, with_c))
           + (c - mean_c) * array_dot_product(with_a, array_cross_product(with_b, with_y))
       ) / determinant AS forecast_fare
FROM usable LEFT JOIN unique_fit ON true
WHERE source = 'events'
