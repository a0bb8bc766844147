SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, count(*) AS rides
FROM (SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start FROM history WHERE event_time IS NOT NULL)
GROUP BY window_start
