WITH hours AS (
    SELECT event_time::DATE + to_hours(hour_of_day) AS hour_start,
           count(*) FILTER (hour(event_time) = hour_of_day) AS rides, count(*) AS day_rides
    FROM events, range(24) AS clock(hour_of_day)
    WHERE event_time IS NOT NULL
    GROUP BY hour_start
),
past_hours AS (
    SELECT event_time::DATE AS day, hour_of_day,
           count(*) FILTER (hour(event_time) = hour_of_day) AS rides, count(*) AS day_rides
    FROM history, range(24) AS clock(hour_of_day)
    WHERE event_time IS NOT NULL
    GROUP BY day, hour_of_day
),
sparseness AS (SELECT coalesce(0.1 * sum(rides::DOUBLE * day_rides) / sum(rides), 0) AS fewest FROM past_hours),
habits AS (
    SELECT isodow(day) > 5 AS weekend, hour_of_day, (sum(rides) + 0.5::DOUBLE) / (sum(day_rides) + 12) AS share,
           sum(rides::DOUBLE * rides / day_rides) / sum(day_rides) - (sum(rides) / sum(day_rides)) ** 2 AS variance
    FROM past_hours, sparseness
    WHERE day_rides >= fewest
    GROUP BY weekend, hour_of_day
)
SELECT hour_start, rides, day_rides * coalesce(share, 1 / 24) AS expected_rides,
       CASE WHEN day_rides >= fewest THEN (rides - expected_rides) / sqrt(
           greatest(variance * day_rides * day_rides, expected_rides, (0.1 * expected_rides) ** 2)
       ) END AS z_score,
       day_rides < fewest AS sparse_date
FROM hours
CROSS JOIN sparseness
LEFT JOIN habits ON weekend = (isodow(hour_start) > 5) AND hour_of_day = hour(hour_start)
