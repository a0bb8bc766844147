WITH rides AS (
    SELECT *, event_time::DATE AS event_date FROM scored_events WHERE residual IS NOT NULL AND event_time IS NOT NULL
),
lines AS (
    SELECT test_date, count(*) AS train_rides, regr_intercept(fare_amount, distance_km) AS intercept,
           regr_slope(fare_amount, distance_km) AS slope
    FROM (SELECT DISTINCT event_date AS test_date FROM rides)
    JOIN rides ON event_date BETWEEN test_date - 7 AND test_date - 1
    GROUP BY test_date
    HAVING max(distance_km) > min(distance_km)
)
SELECT test_date, train_rides, count(*) AS test_rides, intercept, slope,
       sqrt(avg((fare_amount - intercept - slope * distance_km) ** 2)) AS rmse, sqrt(avg(residual ** 2)) AS frozen_rmse
FROM lines JOIN rides ON event_date = test_date
GROUP BY ALL
