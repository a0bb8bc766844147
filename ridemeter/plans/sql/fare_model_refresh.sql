WITH rides AS (
    SELECT *, max(received_at::DATE) OVER () - received_at::DATE AS age FROM scored_events WHERE residual IS NOT NULL
),
challenger AS (
    SELECT count(*) AS train_rides, regr_intercept(fare_amount, distance_km) AS new_intercept,
           CASE WHEN max(distance_km) > min(distance_km) THEN regr_slope(fare_amount, distance_km) END AS new_slope
    FROM rides WHERE age BETWEEN 1 AND 7
),
contest AS (
    SELECT count(*) AS test_rides, sqrt(avg(residual ** 2)) AS current_rmse,
           sqrt(avg((fare_amount - new_intercept - new_slope * distance_km) ** 2)) AS challenger_rmse,
           coalesce(challenger_rmse < current_rmse, false) AS promoted
    FROM rides, challenger WHERE age = 0
)
SELECT train_rides, test_rides, current_rmse, challenger_rmse, promoted,
       if(promoted, new_intercept, intercept) AS intercept, if(promoted, new_slope, slope) AS slope
FROM challenger, contest, fare_line
