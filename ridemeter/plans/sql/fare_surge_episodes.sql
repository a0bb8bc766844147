WITH surging AS (
    SELECT *, base_fare + hour_coef * hour(window_start) + minute_coef * minute(window_start) AS expected,
           window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS episode
    FROM event_windows, trend_model
    WHERE expected > 0 AND avg_fare / expected > 1.25
)
SELECT min(window_start) AS episode_start, max(window_start) + INTERVAL 5 MINUTE AS episode_end,
       count(*) AS window_count, sum(rides)::BIGINT AS rides, sum(avg_fare * rides) / sum(rides) AS avg_fare,
       max(avg_fare / expected) AS peak_ratio
FROM surging
GROUP BY episode
HAVING count(*) >= 2
