SELECT dataset, count(residual) AS rides, sqrt(avg(residual ** 2)) AS rmse, avg(abs(residual)) AS mae,
       max(abs(residual)) AS max_deviation,
       CASE WHEN max(fare_amount) > min(fare_amount) THEN 1 - avg(residual ** 2) / var_pop(fare_amount) END AS r2
FROM (VALUES ('history'), ('events')) AS datasets(dataset)
LEFT JOIN (
    SELECT 'history' AS dataset, fare_amount, residual FROM scored_history
    UNION ALL
    SELECT 'events', fare_amount, residual FROM scored_events WHERE residual IS NOT NULL
) USING (dataset)
GROUP BY dataset
