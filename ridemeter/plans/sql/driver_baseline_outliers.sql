SELECT arrival_id, driver_id, residual,
       avg(residual) OVER baseline AS baseline_mean, stddev_samp(residual) OVER baseline AS baseline_sd,
       (residual - baseline_mean) / baseline_sd AS z_score
FROM scored_events
WHERE driver_id IS NOT NULL AND residual IS NOT NULL AND event_time IS NOT NULL
WINDOW baseline AS (PARTITION BY driver_id ORDER BY event_time, arrival_id ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER baseline = 20 AND baseline_sd > 0.01 AND abs(z_score) > 3
