WITH rides AS (
    SELECT date_trunc('minute', event_time) AS ride_minute,
           max(event_time) OVER (ORDER BY received_at, arrival_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS newest
    FROM events WHERE event_time IS NOT NULL
),
misses AS (
    SELECT delay_minutes, ride_minute,
           len([ahead FOR ahead IN [1, 2, 3, 4, 5]
                IF ride_minute + to_minutes(ahead) <= newest - to_minutes(delay_minutes)]) AS missed
    FROM (VALUES (0), (1), (5), (15), (60), (1440)) AS delays(delay_minutes) LEFT JOIN rides ON true
)
SELECT delay_minutes, count(ride_minute) AS rides, count(*) FILTER (missed BETWEEN 1 AND 4) AS partly_lost,
       count(*) FILTER (missed = 5) AS wholly_lost, sum(missed)::BIGINT AS windows_missed
FROM misses
GROUP BY delay_minutes
