WITH training AS (
    SELECT span_days, distance_km, fare_amount
    FROM (
        SELECT *, max(event_time::DATE) OVER () - event_time::DATE AS age
        FROM priced_history WHERE event_time IS NOT NULL
    )
    JOIN unnest([1, 2, 4, 7, 14, 28]) AS spans(span_days) ON age < span_days
),
lines AS (
    SELECT span_days, count(*) AS train_rides,
           if(max(distance_km) > min(distance_km), regr_slope(fare_amount, distance_km), 0) AS slope,
           avg(fare_amount) - slope * avg(distance_km) AS intercept
    FROM training
    GROUP BY span_days
)
SELECT span_days, train_rides, intercept, slope,
       (SELECT sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2))
        FROM training WHERE training.span_days = lines.span_days) AS train_rmse,
       (SELECT sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2)) FROM events) AS test_rmse
FROM lines
