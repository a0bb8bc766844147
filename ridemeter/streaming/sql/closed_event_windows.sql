SELECT window_start, window_end, count(*) AS rides, avg(fare_amount) AS avg_fare
FROM windowed_events
WHERE window_end <= (SELECT max(event_time) - INTERVAL 1 MINUTE FROM events)
GROUP BY ALL
