WITH scaled AS (
    SELECT driver_id, event_time::DATE AS event_date, residual, asinh(residual / greatest(training_rmse, 0.01)) AS level
    FROM scored_events, training_error
    WHERE driver_id IS NOT NULL AND residual IS NOT NULL AND event_time IS NOT NULL
),
rides AS (
    SELECT driver_id, event_date, residual, level - avg(level) OVER (PARTITION BY event_date) AS markup FROM scaled
),
splits AS (
    SELECT driver_id, shift_date,
           count(*) FILTER (event_date < shift_date) AS rides_before,
           count(*) FILTER (event_date >= shift_date) AS rides_after,
           avg(residual) FILTER (event_date < shift_date) AS residual_before,
           avg(residual) FILTER (event_date >= shift_date) AS residual_after,
           avg(markup) FILTER (event_date >= shift_date) - avg(markup) FILTER (event_date < shift_date) AS shift,
           greatest(var_pop(markup) FILTER (event_date < shift_date), 0.0001) AS variance_before,
           greatest(var_pop(markup) FILTER (event_date >= shift_date), 0.0001) AS variance_after
    FROM rides JOIN (SELECT DISTINCT driver_id, event_date AS shift_date FROM rides) USING (driver_id)
    GROUP BY driver_id, shift_date
    HAVING rides_before >= 10 AND rides_after >= 10
)
SELECT driver_id, shift_date, rides_before, rides_after, residual_before, residual_after,
       shift / sqrt(variance_before / rides_before + variance_after / rides_after) AS z_score
FROM splits
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY shift * shift * rides_before * rides_after DESC, shift_date) = 1
