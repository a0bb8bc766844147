WITH rides AS (
    SELECT is_past, event_time::DATE AS event_date, fare_amount, if(is_past, fare_amount, NULL) AS past_fare,
           floor(least(greatest(distance_km, 0), 50) / 2) AS band, hour(event_time) AS hour_of_day
    FROM (SELECT *, true AS is_past FROM history UNION ALL BY NAME SELECT *, false AS is_past FROM events)
    WHERE distance_km IS NOT NULL AND fare_amount IS NOT NULL AND event_time IS NOT NULL
),
priced AS (
    SELECT *, avg(past_fare) OVER () AS usual,
           coalesce(avg(past_fare) OVER (PARTITION BY band), usual) AS by_distance,
           coalesce(avg(past_fare) OVER (PARTITION BY band, hour_of_day), by_distance) AS by_distance_and_hour
    FROM rides
)
SELECT event_date, count(*) AS rides, avg(fare_amount) AS avg_fare, any_value(usual) AS history_avg_fare,
       avg(by_distance - usual) AS distance_effect, avg(by_distance_and_hour - by_distance) AS timing_effect,
       avg(fare_amount - by_distance_and_hour) AS price_effect
FROM priced
WHERE NOT is_past
GROUP BY event_date
