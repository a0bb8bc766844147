WITH errors AS (
    SELECT model_id, fare_amount - (intercept + coefficients[1] * distance_km) AS residual,
           row_number() OVER (PARTITION BY arrival_id ORDER BY abs(residual), model_id) AS place
    FROM events, complete_saves
    WHERE model_name = 'fare' AND distance_km IS NOT NULL AND fare_amount IS NOT NULL
)
SELECT model_id, count(*) AS rides, avg(residual) AS mean_residual, sqrt(avg(residual ** 2)) AS rmse,
       avg(abs(residual)) AS mae, count(*) FILTER (place = 1) AS closest_rides,
       row_number() OVER (ORDER BY round(rmse, 9), model_id)::INTEGER AS model_rank
FROM errors
GROUP BY model_id
