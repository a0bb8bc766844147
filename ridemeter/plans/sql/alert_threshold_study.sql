WITH thresholds AS (
    SELECT rmse_multiple, rmse_multiple * training_rmse AS threshold
    FROM unnest([1, 2, 3, 4, 6, 10]) AS multiples(rmse_multiple), training_error
),
days AS (
    SELECT rmse_multiple, threshold, count(*) FILTER (residual > 0) AS above, count(*) FILTER (residual < 0) AS below,
           sum(deviation) AS deviations
    FROM thresholds LEFT JOIN scored_events ON deviation > threshold
    GROUP BY rmse_multiple, threshold, received_at::DATE
)
SELECT rmse_multiple, threshold, sum(above)::BIGINT AS over_alerts, sum(below)::BIGINT AS under_alerts,
       max(above + below) AS busiest_day_alerts, coalesce(sum(deviations), 0) AS alerted_deviation
FROM days
GROUP BY ALL
