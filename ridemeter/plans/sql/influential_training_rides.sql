WITH fit AS (
    SELECT count(*) AS n, sum(residual ** 2) / (n - 2) AS s2, avg(distance_km) AS mean_km,
           n * var_pop(distance_km) AS spread
    FROM scored_history
    HAVING n > 2 AND max(distance_km) > min(distance_km) AND s2 > 1e-18
)
SELECT trip_id, distance_km, fare_amount, residual, 1 / n + (distance_km - mean_km) ** 2 / spread AS leverage,
       residual ** 2 * leverage / (2 * s2 * (1 - leverage) ** 2) AS cooks_distance
FROM scored_history, fit
WHERE leverage < 1 - 1e-12 AND cooks_distance > 4 / n
