WITH lines AS (
    SELECT trip_id, distance_km, fare_amount, event_time FROM feed WHERE fare_amount IS NOT NULL
    QUALIFY trip_id IS NULL OR row_number() OVER (PARTITION BY trip_id ORDER BY received_at DESC, line_id DESC) = 1
),
rides AS (
    SELECT * FROM lines
    UNION ALL
    SELECT trip_id, distance_km, fare_amount, event_time FROM history ANTI JOIN lines USING (trip_id)
    WHERE fare_amount IS NOT NULL
),
line AS (
    SELECT if(max(distance_km) > min(distance_km), regr_slope(fare_amount, distance_km), 0) AS slope,
           avg(fare_amount) - slope * avg(distance_km) AS intercept, count(*) AS observations
    FROM rides WHERE distance_km IS NOT NULL
),
windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, avg(fare_amount) AS y
    FROM rides WHERE event_time IS NOT NULL GROUP BY ALL
),
trend AS (
    SELECT (hy * mm - my * hm) / (hh * mm - hm * hm) AS hour_coef,
           (my * hh - hy * hm) / (hh * mm - hm * hm) AS minute_coef,
           mean_fare - hour_coef * mean_hour - minute_coef * mean_minute AS intercept, observations
    FROM (
        SELECT avg(h) AS mean_hour, avg(m) AS mean_minute, avg(y) AS mean_fare, count(*) AS observations,
               coalesce(nullif(var_pop(h), 0), 1) AS hh, coalesce(nullif(var_pop(m), 0), 1) AS mm,
               covar_pop(h, m) AS hm, covar_pop(h, y) AS hy, covar_pop(m, y) AS my
        FROM (SELECT hour(window_start) AS h, minute(window_start) AS m, y FROM windows)
    )
)
SELECT 'fare' AS model_name, unnest(['intercept', 'distance_km']) AS term,
       unnest([intercept, slope]) AS coefficient, observations
FROM line
UNION ALL
SELECT 'trend', unnest(['intercept', 'hour_of_day', 'minute_of_hour']),
       unnest([intercept, hour_coef, minute_coef]), observations
FROM trend
