WITH errors AS (
    SELECT unnest(['trend', 'constant', 'previous']) AS predictor,
           this.avg_fare - unnest([
               base_fare + hour_coef * hour(this.window_start) + minute_coef * minute(this.window_start),
               mean_fare,
               earlier.avg_fare
           ]) AS error
    FROM event_windows AS this
    JOIN event_windows AS earlier ON this.window_start = earlier.window_start + INTERVAL 5 MINUTE, trend_model
)
SELECT predictor, count(error) AS window_count, sqrt(avg(error ** 2)) AS rmse, avg(abs(error)) AS mae
FROM (VALUES ('trend'), ('constant'), ('previous')) AS predictors(predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
