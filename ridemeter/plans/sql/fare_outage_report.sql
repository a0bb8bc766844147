WITH windows AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS rides,
           count(*) - count(fare_amount) AS unpriced, sum(predicted_fare) FILTER (fare_amount IS NULL) AS loss
    FROM scored_events
    WHERE event_time IS NOT NULL
    GROUP BY window_start
    HAVING unpriced > count(fare_amount)
),
outages AS (
    SELECT *, window_start - to_minutes(5 * row_number() OVER (ORDER BY window_start)) AS outage FROM windows
)
SELECT min(window_start) AS outage_start, max(window_start) + INTERVAL 5 MINUTE AS outage_end,
       sum(rides)::BIGINT AS rides, sum(unpriced)::BIGINT AS unpriced_rides, coalesce(sum(loss), 0) AS estimated_loss
FROM outages
GROUP BY outage
HAVING unpriced_rides >= 3
