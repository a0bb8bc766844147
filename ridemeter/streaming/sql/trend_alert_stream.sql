WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(fare_amount) AS rides,
           avg(fare_amount) AS avg_fare, var_pop(fare_amount) AS variance
    FROM feed
    GROUP BY ALL
),
fares AS (
    SELECT isodow(event_time) > 5 AS weekend, hour(event_time) AS hour_of_day, fare_amount
    FROM history WHERE event_time IS NOT NULL AND fare_amount IS NOT NULL
),
by_kind AS (
    SELECT weekend, hour_of_day, avg(fare_amount) AS mean, var_pop(fare_amount) AS variance
    FROM fares GROUP BY ALL HAVING count(*) >= 30
),
by_hour AS (
    SELECT hour_of_day, avg(fare_amount) AS mean, var_pop(fare_amount) AS variance
    FROM fares GROUP BY ALL HAVING count(*) >= 30
),
overall AS (SELECT avg(fare_amount) AS mean, var_pop(fare_amount) AS variance FROM fares),
judged AS (
    SELECT window_start, rides, avg_fare, coalesce(by_kind.mean, by_hour.mean, overall.mean) AS usual_avg_fare,
           greatest(windows.variance, coalesce(by_kind.variance, by_hour.variance, overall.variance)) AS scatter
    FROM windows
    CROSS JOIN overall
    LEFT JOIN by_kind ON weekend = (isodow(window_start) > 5) AND by_kind.hour_of_day = hour(window_start)
    LEFT JOIN by_hour ON by_hour.hour_of_day = hour(window_start)
    WHERE rides > 0 AND window_start + INTERVAL 5 MINUTE <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM feed)
)
SELECT window_start, rides, avg_fare, usual_avg_fare,
       (avg_fare - usual_avg_fare) / sqrt(scatter / rides + greatest(abs(0.1 * usual_avg_fare), 0.01) ** 2) AS z_score
FROM judged
WHERE abs(z_score) > 3
